"""Language identification by cross-parsing.

Labelled text of each language is held as a suffix automaton.  A document is
cut, from left to right, into the longest phrases that occur in that text; the
fewer phrases a language needs for each letter, the closer the document is to
it.  The language that needs fewest wins.  Nothing but the text is looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled text held for each language: whole documents, at most so many of them and, but for the first, so many letters in
#: all.  Those of up to ``USUAL_LETTERS`` come first, so that a few long ones do not take the place of many.
SAMPLE_DOCUMENTS, SAMPLE_LETTERS, USUAL_LETTERS = 64, 64_000, 4_000
#: Texts are parsed in blocks of so many letters, side by side.
BLOCK = 256
BLOCKS_AT_ONCE = 16_384
GAP, OTHER = 1, 0


def labelled_sample(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    id_col: str = "doc_id") -> dict[str, str]:
    """Text of each language to compare with: up to ``SAMPLE_DOCUMENTS`` whole documents of each.

    The documents are those whose id hashes lowest, so that neither order nor
    partitioning matters.  Rows without language or text are passed over.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("_order"), F.xxhash64(text_col).alias("_hash"),
        F.length(text_col).alias("size"), F.col(text_col).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.col("size") > USUAL_LETTERS, "_order", "_hash")
    ranked = labelled.drop("text").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE_DOCUMENTS)
    so_far = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = (ranked.withColumn("_so_far", so_far).where((F.col("_rank") == 1) | (F.col("_so_far") <= SAMPLE_LETTERS))
              .select("lang", "_order", "_hash").distinct())
    # at most SAMPLE_DOCUMENTS rows of each language are broadcast
    rows = (labelled.join(F.broadcast(chosen), ["lang", "_order", "_hash"]).groupBy("lang")
            .agg(F.sort_array(F.collect_set(F.struct("_order", "text"))).alias("texts")).collect())
    return {r.lang: "\n".join(t.text for t in r.texts) for r in rows}


def letters(text: str) -> str:
    """Lower-cased letters of a text, with one gap between words."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class Transitions:
    """Where each state leads for each symbol, with room only for the steps that exist.

    The steps of all states share one row of places: a state's step for a symbol lies at the
    state's own start plus the symbol, where no other state has one.
    """

    def __init__(self, steps: list[dict[int, int]], width: int):
        self.start = np.zeros(len(steps), np.int64)
        used, free, end, goals = bytearray(width), 0, 0, []
        for state in sorted((n for n, step in enumerate(steps) if step), key=lambda n: -len(steps[n])):
            symbols = sorted(steps[state])
            offsets = [s - symbols[0] for s in symbols]
            while used[free]:
                free += 1
            at = free
            while at < end and any(used[at + n] for n in offsets):
                at = at + 1 if at < free + 64 else end  # a state that fits nowhere near goes behind all others
            for s, n in zip(symbols, offsets):
                used[at + n] = 1
                goals.append((at + n, state, steps[state][s]))
            self.start[state] = at - symbols[0] + width  # never below zero
            end = max(end, at + offsets[-1] + 1)
            used.extend(bytes(max(0, end + width + 1 - len(used))))
        place, owner, goal = np.array(goals or [(0, -1, 0)], np.int64).T
        self.owner = np.full(len(used) + 2 * width, -1, np.int32)
        self.goal = np.zeros(len(self.owner), np.int32)
        self.owner[place + width], self.goal[place + width] = owner, goal

    def __call__(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states that follow; 0 where there is no step."""
        place = self.start[states] + symbols
        return np.where(self.owner[place] == states, self.goal[place], 0)


class LanguageParser:
    """Suffix automata of all languages side by side; state 0 means that there is no such phrase."""

    def __init__(self, samples: dict[str, str]):
        self.langs = sorted(samples)
        texts = {lang: f" {letters(samples[lang])} " for lang in self.langs}
        alphabet = sorted(set("".join(texts.values())) - {" "})
        # other characters: letters without a column end a phrase, the rest are gaps
        self.symbol = np.fromiter((OTHER if chr(c).isalpha() else GAP for c in range(0x110000)),
                                  np.int32, 0x110000)
        for column, letter in enumerate(alphabet, 2):
            self.symbol[ord(letter)] = column
        steps, roots = [{}], []
        for lang in self.langs:
            first = len(steps)
            roots.append(first)
            own = automaton(self.symbol[codes(texts[lang])].tolist())
            steps += [{symbol: first + target for symbol, target in step.items() if symbol != OTHER} for step in own]
        self.follow = Transitions(steps, len(alphabet) + 2)
        self.roots = np.array(roots, np.int64)

    def step(self, state: np.ndarray, root: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and whether a phrase starts with the symbol."""
        target = self.follow(state, symbol)
        ended = np.flatnonzero(target == 0)
        starts = state == root
        starts[ended] = True
        again = self.follow(root[ended], symbol[ended])
        target[ended] = np.where(again == 0, root[ended], again)
        return target, starts

    def blocks_alone(self, blocks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each language in each block, and the last states, when a phrase starts with every block."""
        order = np.argsort(-sizes, kind="stable")
        steps, falling = blocks[order].T, -sizes[order]
        root = np.repeat(self.roots[:, None], len(blocks), 1)
        state, count = root.copy(), np.zeros(root.shape, np.int64)
        for at in range(sizes.max(initial=0)):
            live = int(np.searchsorted(falling, -at))  # blocks longer than this
            here = root[:, :live].ravel()
            found, starts = self.step(state[:, :live].ravel(), here, np.tile(steps[at, :live], len(root)))
            state[:, :live], count[:, :live] = found.reshape(len(root), -1), count[:, :live] + starts.reshape(len(root), -1)
        back = np.argsort(order)
        return count[:, back], state[:, back]

    def phrases(self, blocks: np.ndarray, sizes: np.ndarray, goes_on: np.ndarray, carried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that start in each block, when those of the block before go on, and the last states.

        Blocks are parsed alone first.  Then each is parsed again from where the one before it ended, but only until
        both parses are in the same state, mostly a few letters on; from there they agree.
        """
        count, last = self.blocks_alone(blocks, sizes)
        first = np.repeat(self.roots[:, None], len(blocks), 1)
        while True:
            before = np.column_stack([carried, last[:, :-1]])
            lang, block = np.nonzero(goes_on & (before != first))
            if not len(lang):
                return count, last
            old, new, root = first[lang, block], before[lang, block], self.roots[lang]
            first[lang, block] = new
            for at in range(blocks.shape[1]):
                ends = sizes[block] == at
                last[lang[ends], block[ends]] = new[ends]
                apart = ~ends & (old != new)
                lang, block, old, new, root = (v[apart] for v in (lang, block, old, new, root))
                if not len(lang):
                    break
                symbol = blocks[block, at]
                old, fewer = self.step(old, root, symbol)
                new, more = self.step(new, root, symbol)
                count[lang, block] += more.astype(np.int64) - fewer
            last[lang, block] = new

    def rates(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per letter of each text in each language, and the letters."""
        counts = np.zeros((len(self.langs), len(texts)))
        sizes = np.zeros(len(texts), np.int64)
        blocks, owners, carried, last_owner = [], [], self.roots, -1

        def parse():
            nonlocal carried, last_owner
            lengths, owner = np.array([len(b) for b in blocks]), np.array(owners)
            full = np.zeros((len(blocks), BLOCK), np.int32)
            for row, block in enumerate(blocks):
                full[row, :len(block)] = block
            found, last = self.phrases(full, lengths, owner == np.append(last_owner, owner[:-1]), carried)
            for lang in range(len(self.langs)):
                counts[lang] += np.bincount(owner, found[lang], len(texts))
            carried, last_owner = last[:, -1], owner[-1]
            blocks.clear(), owners.clear()

        for n, text in enumerate(texts):
            symbols = self.symbol[codes((text or "").lower())]
            word = symbols != GAP
            sizes[n] = word.sum()
            if not sizes[n]:
                continue
            symbols = symbols[word | np.append(True, word[:-1])]  # one gap between words
            for start in range(0, len(symbols), BLOCK):
                blocks.append(symbols[start:start + BLOCK])
                owners.append(n)
                if len(blocks) == BLOCKS_AT_ONCE:
                    parse()
        if blocks:
            parse()
        return counts / np.maximum(sizes, 1), sizes


def codes(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of a text: for each state, the state that each symbol leads to."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, state = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = step[state][symbol]
            if length[target] != length[state] + 1:  # its longer strings do not end here too
                shorter = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = shorter
                while state >= 0 and step[state].get(symbol) == target:
                    step[state][symbol] = shorter
                    state = link[state]
                target = shorter
            link[new] = target
        last = new
    return step


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> LanguageParser:
    """The parser for labelled text, built once in each Python worker."""
    return LanguageParser(dict(samples))


def identify_languages(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score``, ``letters``, ``phrase_letters``.

    ``score`` (0 to 1) says how much fewer phrases the winner needs than the
    next language; ``phrase_letters`` is the mean length of its phrases.
    Texts that are null or have no letter, and all texts where no language is
    known, are ``und`` with score 0.  Ties go to the first language by name.
    """
    held = tuple(sorted(samples.items()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if held:
                model = parser(held)
                rates, sizes = model.rates(texts)
                best = rates.argmin(0)
                ordered = np.sort(rates, 0)
                known, least = sizes > 0, np.maximum(ordered[0], 1e-9)
                score = 1 - least / np.maximum(ordered[1], least) if len(held) > 1 else np.ones(len(texts))
            else:
                known, sizes = np.zeros(len(texts), bool), np.zeros(len(texts), np.int64)
            if not known.any():
                best, score, least = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(sizes.astype(np.int64)),
                 pa.array(np.where(known, 1 / least, 0.0))],
                names=[id_col, "lang_pred", "score", "letters", "phrase_letters"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, lang_pred string, score double, letters long, phrase_letters double")
