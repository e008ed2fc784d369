"""Exact histogram of document lengths in tokens, and what every context limit keeps.

Documents are encoded whole and only their lengths leave the task, already
counted.  Sums over the histogram then answer totals, quantiles and
truncated totals for any limit without another look at the text.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.ordered import running_total
from plateflow.session import ensure_checkpoint_dir

# How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space of a length that the pattern above cannot match.
_LONG_SPACE = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text.  Very long white space is encoded apart, as the one piece that the pattern would make of it."""
    total, at = 0, 0
    for run in _LONG_SPACE.finditer(text):
        # A last space before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``length, docs``: how many documents have each length in tokens (null text: 0)."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks)
        lengths: Counter[int] = Counter()
        for batch in batches:
            lengths.update(token_count(encoding, text) if text else 0 for text in batch["text"])
        yield pd.DataFrame({"length": list(lengths), "docs": list(lengths.values())}, dtype="int64")

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "length long, docs long")
    return counted.groupBy("length").agg(F.sum("docs").alias("docs"))


def context_limits(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``docs`` and ``longer_docs`` count the documents of that length and
    beyond it, ``share`` is the part of all documents that fit (so the first
    row with ``share >= q`` gives the q-quantile), ``tokens`` the tokens of
    all documents that fit, and ``truncated_tokens`` the tokens left when
    longer documents are cut at the limit.  Between two rows, the last grows
    by ``longer_docs`` per token.  An empty table gives no rows.

    ``ranks_file`` holds the vocabulary as base64 tokens with their ranks; it
    defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    histogram = length_histogram(docs, ranks_file).checkpoint()
    total = histogram.agg(F.sum("docs")).first()[0] or 0
    sums = running_total(histogram, [], "length", F.col("docs"), "fitting", chunk=4096)
    sums = running_total(sums, [], "length", F.col("docs") * F.col("length"), "tokens", chunk=4096)
    longer = F.lit(total) - F.col("fitting")
    return sums.select(
        "length", "docs", longer.alias("longer_docs"), (F.col("fitting") / F.lit(total)).alias("share"), "tokens",
        (F.col("tokens") + F.col("length") * longer).alias("truncated_tokens"),
    )
