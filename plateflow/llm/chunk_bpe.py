"""Byte-pair encoding that encodes text shared between documents once.

1. A rolling hash over the last 32 characters cuts every text into chunks.
   The cuts depend on the text around them alone, so a passage that several
   documents share yields the same chunks in each.
2. Chunks that occur more than once are encoded once, wherever one of their
   documents lies, and their ids travel to the others.  All other text is
   encoded in place.
3. A cut may fall inside a word.  At every join, the word that straddles it
   is encoded anew, and what remains of a chunk's ids is used only if they
   agree with its first and last word; otherwise the chunk is encoded again.

Works with vocabularies that drop white space: there, words between white
space are encoded independently of each other, which makes the repaired
result equal to that of encoding the whole text.

Identical texts are encoded once.  Texts cross the network once, compressed,
by digest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plateflow.session import ensure_checkpoint_dir

# One cut in so many characters on average: a power of two.
CHUNK_CHARS = 1024
# Words whose ids a worker remembers.
MEMO_WORDS = 400_000
ROWS = 1000

# Control characters that Python takes for white space, but vocabularies do not.
_CONTROLS = re.compile("[\x1c-\x1f\x85]")
_SPACE = re.compile("[ \t\n\r]+")
# Latin letters, composed, with a full stop or comma at the end if any.
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+[.,]?")


class WordEncoder(dict):
    """Ids of single words, as packed integers; words are encoded when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.packed = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.tokens = [self.tokenizer.id_to_token(n) or "" for n in range(self.tokenizer.get_vocab_size())]
        self.signs = {sign: self.tokenizer.encode(sign, add_special_tokens=False).ids for sign in ".,"}
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # Plain words can go straight to the merges if that gives what the whole tokenizer gives.
        samples = ["Word", "words", "\u00dcber", "\u00c9t\u00e9", "ma\u00f1ana"]
        self.direct = all(self._merge(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in samples)

    def _merge(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = self.bytes.pre_tokenize_str(word)[0][0]
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        if self.direct and _PLAIN.fullmatch(word):
            # Letters and signs are never merged with each other.
            core = word.rstrip(".,")
            ids = self._merge(core)
            if core != word:
                ids += self.signs[word[-1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = np.array(ids, self.packed).tobytes()
        return value

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.__getitem__, _SPACE.split(text) if _CONTROLS.search(text) else text.split()))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, self.packed).tolist()
        if self.tokenizer.decoder is None:  # tokens are then set apart by spaces
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def chunks(text: str) -> list[str]:
    """A text cut after every place where the hash of the last 32 characters ends in zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled = codes * np.uint32(0x9E3779B1)
    rolled ^= rolled >> np.uint32(15)
    for width in (1, 2, 4, 8, 16):
        rolled[width:] += rolled[:-width] << np.uint32(width)
    cuts = np.flatnonzero(rolled < np.uint32(2**32 // CHUNK_CHARS)) + 1
    edges = [0, *cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:], strict=False) if a < b]


def join_chunks(pieces: list[str], known: dict[int, bytes], encode: Callable[[str], bytes]) -> bytes:
    """Ids of the joined pieces, using the ids known for some of them."""
    done, open_word = [], ""
    for n, piece in enumerate(pieces):
        spaces = _SPACE.search(piece)
        if not spaces:
            open_word += piece
            continue
        first, last = piece[: spaces.start()], piece[max(map(piece.rfind, " \t\n\r")) + 1 :]
        done.append(encode(open_word + first))
        open_word = last
        head, tail, ids = encode(first), encode(last), known.get(n)
        if ids is not None and len(ids) >= len(head) + len(tail) and ids.startswith(head) and ids.endswith(tail):
            done.append(ids[len(head) : len(ids) - len(tail)])
        else:
            done.append(encode(piece[spaces.start() : len(piece) - len(last)]))
    done.append(encode(open_word))
    return b"".join(done)


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` never null, and ``text_key``, a digest that equal texts share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Never null, so that no branch of a plan adds a null filter and shuffles the texts again.
    return docs.withColumn("text", text).withColumn("text_key", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")))


def _read(tokenizer_file: str | None) -> str:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per distinct text of ``docs``: ``text_key``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers, equal to the
    tokenizer's own for the whole text without special tokens added;
    ``decoded`` is what it makes of them again.  A null text counts as empty
    and has no ids.  ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``; it is read once and sent along with the tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = _read(tokenizer_file)
    keyed = with_text_key(docs.select("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, n, xxhash.xxh3_128_digest(piece.encode("utf-8", "surrogatepass")))
                for key, text in zip(batch["text_key"], batch["text"], strict=True)
                for n, piece in enumerate(chunks(text))
            ]
            yield pd.DataFrame(rows, columns=["text_key", "n", "chunk"])

    pieces = keyed.select("text_key", "text").mapInPandas(cut, "text_key binary, n int, chunk binary").distinct().checkpoint()
    place = F.struct("text_key", "n")
    shared = pieces.groupBy("chunk").agg(F.min(place).alias("home"), F.max(place).alias("last")).filter("home != last")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"], "packed": [pack(t.encode("utf-8", "surrogatepass")) for t in batch["text"]]})

    def plain(packed: bytes) -> str:
        return zstandard.decompress(packed).decode("utf-8", "surrogatepass")

    def encode_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows = []
            for packed, wanted in zip(batch["packed"], batch["wanted"], strict=True):
                parts = chunks(plain(packed))
                rows += [(w["chunk"], encoder.encode(parts[w["n"]])) for w in wanted]
            yield pd.DataFrame(rows, columns=["chunk", "ids"])

    def encode_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part, rows = batch.iloc[start : start + ROWS], []
                for key, content, known in zip(part["text_key"], part["packed"], part["known"], strict=True):
                    text = plain(content)
                    if known is None:
                        packed = encoder.encode(text)
                    else:
                        packed = join_chunks(chunks(text), {k["n"]: k["ids"] for k in known}, encoder.encode)
                    ids = np.frombuffer(packed, encoder.packed)
                    rows.append((key, len(ids), ids.astype("<u4").tobytes(), encoder.decode(packed)))
                yield pd.DataFrame(rows, columns=["text_key", "n_tokens", "ids", "decoded"])

    # Both uses of the distinct texts read the same shuffle.
    stored = keyed.select("text_key", "text").mapInPandas(compress, "text_key binary, packed binary")
    stored = stored.select(F.coalesce("text_key", F.lit(b"")).alias("text_key"), "packed")
    texts = stored.groupBy("text_key").agg(F.any_value("packed").alias("packed"))
    homes = shared.groupBy(F.col("home.text_key").alias("text_key")).agg(F.collect_list(F.struct("home.n", "chunk")).alias("wanted"))
    encoded = texts.join(homes, "text_key").select("packed", "wanted").mapInPandas(encode_shared, "chunk binary, ids binary")
    known = pieces.join(encoded, "chunk").groupBy("text_key").agg(F.collect_list(F.struct("n", "ids")).alias("known"))
    return texts.join(known, "text_key", "left").select("text_key", "packed", "known").mapInPandas(
        encode_all, "text_key binary, n_tokens long, ids binary, decoded string"
    )


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, result: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the columns of :func:`encode_texts`.

    ``result`` names other columns made from those, such as digests.  They
    are computed per distinct text, before the rows of equal texts get them.
    """
    columns = [column.alias(name) for name, column in (result or {c: F.col(c) for c in ("n_tokens", "ids", "decoded")}).items()]
    texts = encode_texts(docs, tokenizer_file).select("text_key", *columns)
    return with_text_key(docs.select("doc_id", "text")).select("doc_id", "text_key").join(texts, "text_key").drop("text_key")
