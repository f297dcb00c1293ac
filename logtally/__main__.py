from logtally.cli import main

main()
