"""Token counts against the tokenizer library itself."""

import os

from tokenizers import Tokenizer

from logtally.llm.tokens import TOKENIZER_FILE, document_tokens, whole_tokens, with_token_count

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = [
    "I'll say 'it's' fine.  Two  spaces\n\n\nand\ttabs \n end  ", None, "", " ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endof",
    "Ünïcödé 漢字かな 🎉🎉   x ½ ² Ⅷ ٣", "x" * 5000, "word " * 40_000, "!!!'s ''re don't DON'T", "\x00\x01\r\n\x85 z", "�",
]


def test_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(t, "old") for t in TEXTS * 2], "text string, n_tokens string")
    rows = with_token_count(docs, PATH).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), repr(row.text)[:50]
    assert with_token_count(docs.limit(0), PATH).count() == 0


def test_whole_tokens_are_single():
    tokenizer = Tokenizer.from_file(PATH)
    whole = whole_tokens(tokenizer)
    assert len(whole) > 40_000 and " the" in whole
    assert all(len(tokenizer.encode(t, add_special_tokens=False).ids) == 1 for t in whole[::97])


def test_query_over_the_tables(spark, data_root):
    tokenizer = Tokenizer.from_file(PATH)
    texts = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    for row in document_tokens(spark, f"{data_root}/sf0.01").collect():
        n = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(texts[row.doc_id].encode()), n, n > 512)
