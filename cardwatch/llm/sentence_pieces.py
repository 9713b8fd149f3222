"""SentencePiece encoding of whole texts by a Viterbi search that shares word prefixes.

Texts are cut before each run of spaces, shown as marks. The distinct marked words of a
batch are sorted, which walks their trie depth first: a word starts from the forward scores
of the prefix it shares with the word before and only scores the characters that are new.
The segmentation has the highest sum of piece scores; characters without a piece are
written as bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.encoder import WordEncoder
from cardwatch.llm.words import read_spaced_words, slices

MARK = "▁"
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Pieces and scores of a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.pieces, self.bytes, self.texts = {}, {}, []
        for number in range(source.get_piece_size()):
            piece = source.id_to_piece(number)
            special = source.is_control(number) or source.is_unknown(number)
            if source.is_byte(number):
                self.bytes[int(piece[3:5], 16)] = number
                self.texts.append(bytes([int(piece[3:5], 16)]))
            else:
                self.texts.append(b"" if special else piece.replace(MARK, " ").encode())
                if not special and MARK not in piece.lstrip(MARK):
                    self.pieces[piece] = (source.get_score(number), number)
        self.unknown = min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY
        self.scores = dict.fromkeys(piece[k:] for piece in self.pieces for k in range(len(piece)))
        self.scores.update((piece, score) for piece, (score, _) in self.pieces.items())
        self.table = pa.array(self.texts, pa.binary())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has; words start with their spaces.

        Each place is scored from its nearest start backwards, as long as some piece ends in
        the characters passed.
        """
        marked = [w.replace(" ", MARK) for w in words]
        result: list[list[int]] = [[]] * len(words)
        scores, starts, last, endings = [0.0], [0], "", self.scores
        for place in sorted(range(len(marked)), key=marked.__getitem__):
            word = marked[place]
            shared = len(os.path.commonprefix((word, last)))
            del scores[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, start = scores[end - 1] + self.unknown, end - 1
                for begin in range(end - 1, -1, -1):
                    part = word[begin:end]
                    if part not in endings:
                        break
                    score = endings[part]
                    if score is not None and scores[begin] + score >= best:
                        best, start = scores[begin] + score, begin
                scores.append(best)
                starts.append(start)
            result[place], last = self._trace(word, starts), word
        return (np.fromiter(chain.from_iterable(result), np.uint32),
                np.fromiter(map(len, result), np.int64, len(result)))

    def _trace(self, word: str, starts: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            part = word[starts[end]:end]
            if part in self.pieces:
                ids.append(self.pieces[part][1])
            else:
                ids += [self.bytes[b] for b in reversed(part.replace(MARK, " ").encode())]
            end = starts[end]
        return ids[::-1]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids, without the space put before every text; a null list gives
        an empty text, bytes that are no UTF-8 are replaced."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        pieces = self.table.take(ids.flatten())
        borders = np.frombuffer(pieces.buffers()[1] or bytes(4), np.int32)[ends]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[:borders[-1]]
        full = np.diff(borders) > 0
        borders = borders - np.concatenate([[0], np.cumsum(full)])
        data = np.delete(data, (borders[:-1] + np.cumsum(full) - 1)[full])
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


@cache
def _piece_encoder(model: bytes) -> tuple[PieceModel, WordEncoder]:
    """Model and encoder, kept from one task to the next in the same Python process."""
    pieces = PieceModel(model)
    return pieces, WordEncoder(read_spaced_words, pieces.encode_words)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids",
                 restored_col: str | None = None) -> DataFrame:
    """Add the piece ids of each whole text to ``docs`` as an array, and with ``restored_col``
    whether decoding them gives the text back (null counts as empty).

    A space goes before every text that is not empty, as the models expect. Empty and null
    texts have no ids. Columns of the added names are replaced, others are kept. The mark
    character itself reads as a space, as in the models.
    """
    kept = [c for c in docs.columns if c not in (ids_col, restored_col)]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    kind = rows.select("row").withColumn("ids", F.array().cast("array<int>")).withColumn("restored", F.lit(True)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = _piece_encoder(model)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            text = batch.column("text").fill_null("")
            spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(text, ""), "", " "), text, "")
            ids, offsets = encoder.encode(spaced, [])
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
            restored = pc.equal(pieces.decode(ids), text) if restored_col else pa.nulls(len(ids), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids, restored], ["row", "ids", "restored"])

    return rows.mapInArrow(encode, kind).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("ids").alias(ids_col),
        *([F.col("restored").alias(restored_col)] if restored_col else []))


def decode_ids(docs: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each array of piece ids to ``docs``; null and empty arrays give an
    empty text. A column named ``text_col`` is replaced."""
    kept = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(ids_col).alias("ids"))
    kind = rows.select("row").withColumn("text", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_encoder(model)[0]
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pieces.decode(batch.column("ids"))], ["row", "text"])

    return rows.mapInArrow(decode, kind).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("text").alias(text_col))


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return encode_texts(docs, model, restored_col="restored").select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")
