"""SentencePiece encoding and decoding of whole texts with a merge-based (BPE) vocabulary.

The encoder is a streaming Viterbi search.  For every boundary in the text it keeps
the one last piece that can end there in a valid segmentation: a piece may follow
another only if merging their joint text by the vocabulary's priorities gives back
exactly these two.  Boundaries farther back than the longest piece can no longer be
reached by a new piece, so only a window of that length stays open; as soon as all
paths from the open window run through one boundary, the ids before it are final and
are given out.  The ids equal those of the vocabulary's own library.

Characters outside the vocabulary become one id per UTF-8 byte.  This includes the
character the vocabulary uses to mark spaces, so that decoding returns every text
exactly.  NULL and empty texts have no ids, and an empty table gives an empty one.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.llm.words import slices

SPACE_MARK = "▁"
NEVER = float("inf")
IDS_AT_ONCE = 1 << 18
_SPACED_WORD = re.compile(" *[^ ]+| +")


class PieceCodec:
    """Encodes to and decodes from the ids of one vocabulary."""

    #: Characters of remembered words per generation; a worker holds two generations.
    REMEMBERED = 4_000_000
    #: Pairs of pieces remembered.
    REMEMBERED_PAIRS = 250_000

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.ids, self.ranks, self.bytes_of, self.byte_ids = {}, {}, [], [0] * 256
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                piece = piece.replace(SPACE_MARK, " ")
                self.ids[piece], self.ranks[piece] = i, -vocabulary.get_score(i)
                self.bytes_of.append(piece.encode())
        self.longest = max(map(len, self.ids))
        # With each piece go its length, whether a word starts with it, and whether it may follow the pieces met before it so far.
        self.matches, self.followed = ahocorasick.Automaton(), [{} for _ in self.ids]
        for piece, before in zip(self.ids, self.followed):
            self.matches.add_word(piece, (len(piece), piece, piece[0] == " ", before))
        self.matches.make_automaton()
        self.pairs = 0
        self.edges = functools.lru_cache(None)(self._edges)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The parts at the left and the right end of ``piece`` while its characters are merged.

        Each part comes with the rank of the merge that ends it.  None if merging does not build the piece.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (piece, NEVER)], [*right, (piece, NEVER)]

    def _forget_pairs(self) -> None:
        for before in self.followed:
            before.clear()
        self.pairs = 0

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether merging the joint text leaves exactly these two pieces.

        It does unless, at some moment, the parts that meet between them would be merged first.
        """
        after = self.edges(right)
        if after is None or not left:
            return after is not None
        ending, starting = self.edges(left)[1], after[0]
        i = j = 0
        while True:
            (last, last_until), (first, first_until) = ending[i], starting[j]
            joined = self.ranks.get(last + first, NEVER)
            if joined < last_until and joined <= first_until:
                return False
            if last_until == first_until == NEVER:
                return True
            if last_until <= first_until:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, given out as soon as no later character can change them."""
        # lasts[i]: the piece that ends at boundary base + i; filled: the next boundary without one.
        lasts, base, filled, check = [""], 0, 1, 4 * self.longest
        for at, match in self.matches.iter(text):
            if at + 1 < filled:
                continue
            size, piece, starts_word, before = match
            if at >= filled:  # characters that no piece has
                lasts += text[filled - 1 : at]
                filled = at + 1
            left = lasts[filled - size - base]
            if starts_word and left[-1:] != " ":
                left = ""  # no piece reaches into the next word
            fits = before.get(left)
            if fits is None:
                if self.pairs >= self.REMEMBERED_PAIRS:
                    self._forget_pairs()
                fits = before[left] = self._adjacent(left, piece)
                self.pairs += 1
            if fits:
                lasts.append(piece)
                filled += 1
                if filled > check:
                    final = self._common_boundary(lasts)
                    if final:
                        yield from self._path(lasts, final)
                        base, lasts = base + final, lasts[final:]
                    check = filled + 4 * self.longest
        lasts += text[filled - 1 :]
        yield from self._path(lasts, len(lasts) - 1)

    def _common_boundary(self, lasts: list[str]) -> int:
        """The last boundary that the paths from all open boundaries run through."""
        open_ends = set(range(len(lasts) - self.longest, len(lasts)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - len(lasts[latest]))
        return max(0, open_ends.pop())

    @staticmethod
    def _path(lasts: list[str], end: int) -> list[str]:
        pieces = []
        while end > 0:
            pieces.append(lasts[end])
            end -= len(lasts[end])
        return pieces[::-1]

    def _learn(self, words: list[str]) -> None:
        """Search new words in one stream and remember the ids of each."""
        coming, id_of = iter(words), self.ids.get
        word, left, ids = "", 0, []
        for piece in self.search("".join(words)):
            if not left:
                word = next(coming)
                left = len(word)
            left -= len(piece)
            known = id_of(piece)
            if known is None:
                ids += [self.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(known)
            if not left:
                self._recent[word] = array("i", ids).tobytes()
                ids = []

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``.  No piece reaches over the end of a word, so only words not met lately are searched."""
        if not text:
            return np.empty(0, np.int32)
        words = _SPACED_WORD.findall(" " + text)
        fresh = [w for w in dict.fromkeys(words) if w not in self._recent]
        self._held += sum(map(len, fresh))
        self._recent.update((w, self._older[w]) for w in fresh if w in self._older)
        self._learn([w for w in fresh if w not in self._recent])
        ids = np.frombuffer(b"".join(map(self._recent.__getitem__, words)), np.int32)
        if self._held > self.REMEMBERED:
            self._older, self._recent, self._held = self._recent, {}, 0
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` encode."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()])[1:].decode()


@functools.lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of every whole text in ``ids_col``, and in ``decoded_col``, if named, the text decoded from them.

    Existing columns of these names are replaced.
    """
    made = [ids_col, *([decoded_col] if decoded_col else [])]
    docs = docs.drop(*made)
    types = [T.ArrayType(T.IntegerType(), False), T.StringType()]
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, made, types)])

    def encode(batches):
        codec = _codec(model)
        for part in slices(batches, text_col):
            ids = [codec.encode(t.as_py()) for t in part.column(text_col)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
            if decoded_col:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *made])

    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of every list of ids in ``text_col``; a NULL list gives an empty text."""
    encoded = encoded.drop(text_col)
    schema = T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())])

    def decode(batches):
        codec = _codec(model)
        for batch in batches:
            # Runs of rows with about IDS_AT_ONCE ids; a longer list comes alone.
            part = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids_col)), 0).to_numpy(zero_copy_only=False)) // IDS_AT_ONCE
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if batch.num_rows else []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                rows = batch.slice(start, stop - start)
                texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in rows.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, text_col])

    return encoded.mapInArrow(decode, schema)


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; by default the merge-based vocabulary in the folder TOKENIZER_DIR names."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's ids, with the digest of the text decoded from them and whether it equals the original."""
    model = read_model()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model, decoded_col="decoded").select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )
