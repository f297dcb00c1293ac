"""The word index of a folder of text files."""

import os
import re

from logtally.plans import word_index as I

# Made-up files with names that paths like to change.
FILES = {
    "a b/vol+1.txt": "The Red fox\nred\n\nhen's",
    "a b/50%20é.txt": "fox hen fox",
    "none.txt": "the 123\n",
    "plain.txt": "owl-\nred",
}


def test_words_are_found_in_a_small_part_of_the_index(spark, scratch):
    folder, path = os.path.join(scratch, "books"), os.path.join(scratch, "index")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    for spelling in (folder, folder + "/", f"file:{folder}", f"file://{folder}"):
        I.store_index(I.index_words(I.folder_lines(spark, spelling), ["the"]), path, parts=16)
    rows = {tuple(r) for r in I.read_index(spark, path).collect()}
    assert rows == {
        ("red", "a b/vol+1.txt", 2, 4), ("fox", "a b/vol+1.txt", 1, 4), ("hens", "a b/vol+1.txt", 1, 4),
        ("fox", "a b/50%20é.txt", 2, 3), ("hen", "a b/50%20é.txt", 1, 3),
        ("owl", "plain.txt", 1, 2), ("red", "plain.txt", 1, 2),
    }
    found = I.find_word(spark, path, "fox")
    assert [tuple(r) for r in found.collect()] == [("a b/50%20é.txt", 2, 3), ("a b/vol+1.txt", 1, 4)]
    assert I.find_word(spark, path, "badger").count() == 0
    # Only the parts of the word's hash are scanned, and in them its row groups.
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert re.search(r"PartitionFilters: \[[^\]]*part#", scan) and "EqualTo(word,fox)" in scan
