"""Token counts under a unigram vocabulary, without building the tokens.

A text is cut into units before each run of spaces, and a unit starts with the vocabulary's
mark for each space of its run.  That is exact for vocabularies whose pieces have space
marks only at their start.  In a unit, an Aho-Corasick automaton finds every vocabulary piece in one sweep,
and a Viterbi pass keeps, for each position, the best total score and the number of
pieces on the way there.  Of equal scores the path with the longer last piece wins, as
in the tokenizer itself.  A character without a piece counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from rnalake.llm.texts import per_batch

SPACE = "▁"
#: The first space of each run that follows something else.
RUN = re.compile("(?<=[^ ]) ")
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter(dict):
    """Piece counts of units, worked out at first sight; emptied when it holds ``limit`` units."""

    def __init__(self, pieces: list[tuple[str, float]], limit: int = 400_000):
        import ahocorasick
        super().__init__()
        self.limit = limit
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, unit: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[unit] = n = self.best_count(SPACE + unit.replace(" ", SPACE))
        return n

    def best_count(self, unit: str) -> int:
        ending: list[list] = [[] for _ in range(len(unit) + 1)]
        for last, match in self.automaton.iter(unit):
            ending[last + 1].append(match)
        score, count = [0.0], [0]
        for end in range(1, len(unit) + 1):
            best, pieces = None, 0
            for length, own in ending[end]:
                total = score[end - length] + own
                if best is None or total > best:
                    best, pieces = total, count[end - length] + 1
            char = unit[end - 1]
            if char not in self.single:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, pieces = total, count[end - 1] + len(char.encode("utf-8", "replace"))
            score.append(best)
            count.append(pieces)
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        units = RUN.split(text) if "  " in text or text[0] == " " else text.split(" ")
        return sum(map(self.__getitem__, units))


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    """The counter for a SentencePiece model file, once per worker."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    return PieceCounter([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))])


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and n_tokens; 0 for a null or empty text.

    ``model_file`` is the path of a vocabulary with scores that every worker can open.
    """
    def count(batch: pa.RecordBatch) -> dict:
        own = counter(model_file)
        return {"doc_id": batch["doc_id"], "n_tokens": pa.array([own.count(t.as_py()) for t in batch["text"]], pa.int64())}

    return docs.select("doc_id", "text").mapInArrow(
        per_batch(count), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
