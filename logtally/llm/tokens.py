"""Exact token counts under a byte-level BPE vocabulary.

Most pre-tokens of a text are single tokens. Which vocabulary strings encode
alone as one token is proven beforehand, by encoding each of them; pre-tokens
among those are counted by a lookup, and merges are worked out only for the
rest.
"""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.sources.readers import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
# How this family of vocabularies cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Byte-level vocabularies write printable Latin-1 bytes as themselves and all
# others as the characters from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
# Merged pre-tokens remembered by a task.
REMEMBERED = 400_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    decoded = {tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab(with_added_tokens=False).values()}
    single = [s for s in decoded if s and "�" not in s and PRE_TOKEN.fullmatch(s)]
    encoded = tokenizer.encode_batch(single, add_special_tokens=False)
    return sorted(s for s, e in zip(single, encoded, strict=True) if len(e.ids) == 1)


class TokenCounts(dict):
    """Token count by pre-token: whole tokens from the start, others merged when first seen."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = dict.fromkeys(whole, 1)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        super().__init__(self.whole)

    def __missing__(self, pre_token: str) -> int:
        written = pre_token.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        n = self[pre_token] = len(self.tokenizer.model.tokenize(written))
        return n

    def of(self, text: str) -> int:
        """Tokens of ``text``; special tokens written in it count as one each."""
        specials = len(self.special.findall(text)) if self.special else 0
        parts = self.special.split(text) if specials else (text,)
        return specials + sum(sum(map(self.__getitem__, PRE_TOKEN.findall(part))) for part in parts)

    def forget(self) -> None:
        """Back to the whole tokens once too many others are remembered."""
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)


_loaded: dict[int, TokenCounts] = {}


def with_token_count(docs: DataFrame, tokenizer_path: str, out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; a null text has none.

    ``tokenizer_path`` is read here, not by the tasks. An input column named
    ``out`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))
    number = hash(definition)

    def count(texts: pa.Array) -> pa.Array:
        if number not in _loaded:
            _loaded.clear()
            _loaded[number] = TokenCounts(*shared.value)
        counts, out = _loaded[number], []
        for text in texts:
            out.append(counts.of(text.as_py() or ""))
            counts.forget()
        return pa.array(out, pa.int64())

    return docs.withColumn(out, F.arrow_udf(count, "bigint").asNondeterministic()("text"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    ``tokenizer_dir`` holds the vocabulary; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"),
    )
