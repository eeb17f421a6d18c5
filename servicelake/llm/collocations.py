"""Phrases of two to four words that stand together more often than their parts explain.

Every word starts a sequence of up to four words, and the count of a phrase is the number of sequences that begin
with it. A task sorts its sequences and builds a weighted acyclic automaton of them, cut at fixed borders of the
order. Automata of one range are united and their weights summed up, so a phrase's count is the weight behind
its state. Only a border's own beginnings can lie in two ranges; their sums are added last. Phrases are then
composed with the counts of their parts by joins.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import LOWERED, SYMBOLS, column_blocks, packed_bytes, read_documents, split_words, store, text_bytes
from servicelake.operators.relational import top_k_per_group

LONGEST = 4
LEAST = 30               # occurrences of a phrase
COVERED = (4, 5)         # a phrase goes if so large a share of it lies in one longer phrase
SCALE = 2_000_000
TOP = 2_000
TEXT = 5 << 20           # bytes of text in one automaton
RANGE = 10 << 20         # bytes of text whose sequences one range holds on average
SAMPLED_TEXT = 16 << 20  # bytes of text that the borders are taken from; they affect balance, not results
SAMPLED = 65_536
BREAKS = np.isin(SYMBOLS, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
INSIDE = ~BREAKS & ~np.isin(SYMBOLS, np.frombuffer(b" \t", np.uint8))


@dataclass
class Automaton:
    """Weighted word sequences, each a path from the root. Its states are numbered per depth.

    ``symbols`` and ``parents`` hold the word by which each state is reached and the state before it; ``ends`` holds
    the weight of the sequences that end there. At depth 0 the symbol is a language."""

    langs: pa.Array
    words: pa.Array
    symbols: list[np.ndarray]
    parents: list[np.ndarray]
    ends: list[np.ndarray]

    @classmethod
    def build(cls, langs: pa.Array, words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> "Automaton":
        """From distinct sequences in order, one per row and padded with -1: each adds states from where it leaves the last one."""
        symbols, parents, ends = [], [], []
        new, state = np.zeros(len(paths), bool), np.zeros(len(paths), np.int64)
        new[:1] = True
        for depth in range(paths.shape[1]):
            new[1:] |= paths[1:, depth] != paths[:-1, depth]
            there = paths[:, depth] >= 0
            added = np.flatnonzero(new & there)
            symbols.append(paths[added, depth].astype(np.int32))
            parents.append(state[added].astype(np.int32))
            state = np.cumsum(new & there) - 1
            last = there & (paths[:, depth + 1] < 0) if depth + 1 < paths.shape[1] else there
            end = np.zeros(len(added), np.int64)
            end[state[last]] = weights[last]
            ends.append(end)
        return cls(langs, words, symbols, parents, ends)

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The sequences and their weights."""
        found, weights, path = [], [], np.empty((1, 0), np.int32)
        for symbol, parent, end in zip(self.symbols, self.parents, self.ends):
            path = np.column_stack([path[parent], symbol])
            used = end > 0
            found.append(np.pad(path[used], [(0, 0), (0, len(self.symbols) - path.shape[1])], constant_values=-1))
            weights.append(end[used])
        return np.concatenate(found), np.concatenate(weights)

    def counts(self) -> list[np.ndarray]:
        """Per depth, the weight of all sequences that pass each state."""
        total = [end.copy() for end in self.ends]
        for depth in range(len(total) - 1, 0, -1):
            np.add.at(total[depth - 1], self.parents[depth], total[depth])
        return total

    def states_of(self, lang: bytes, words: list[bytes]) -> list[int]:
        """The states on the way along a sequence, as far as it goes."""
        found, at = [], 0
        for depth, (names, symbol) in enumerate([(self.langs, lang), *((self.words, w) for w in words)]):
            at = np.flatnonzero((self.parents[depth] == at) & (self.symbols[depth] == pc.index(names, pa.scalar(symbol, names.type)).as_py()))
            if not len(at):
                break
            at = at[0]
            found.append(int(at))
        return found

    def pack(self) -> bytes:
        least = lambda x: x.astype(np.min_scalar_type(int(x.max()))) if len(x) else x
        names = [(least(pc.binary_length(v).to_numpy()), b"".join(v.to_pylist())) for v in (self.langs, self.words)]
        # children follow their parents' order, so their number tells them apart
        children = [least(np.bincount(p, minlength=n)) for p, n in zip(self.parents, [1, *map(len, self.symbols)])]
        return pickle.dumps((names, [least(s) for s in self.symbols], children, [least(e) for e in self.ends]), protocol=5)

    @classmethod
    def unpack(cls, packed: bytes) -> "Automaton":
        names, symbols, children, ends = pickle.loads(packed)
        arrays = [pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(np.append(0, np.cumsum(n, dtype=np.int64))), pa.py_buffer(text)])
                  for n, text in names]
        return cls(*arrays, symbols, [np.repeat(np.arange(len(n)), n) for n in children], ends)


def order_paths(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences sorted, equal ones as one with the sum of their weights."""
    high, low = _keys(paths, int(paths.max(initial=0)) + 2)
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(paths)])
    return paths[order[new]], np.add.reduceat(weights[order], new) if len(new) else weights


def _keys(paths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that order sequences of a language and four words."""
    lang, a, b, c, d = (paths.T.astype(np.int64) + 1)
    return (lang * size + a) * size + b, c * size + d


def _sequences(lang: pa.Array, text: pa.Array):
    """Blocks of ``(words, sequences)``: for every word its language's row and the numbers of the words from it on, -1 past the piece's end."""
    data, offsets = packed_bytes(text)
    for first, last in column_blocks(offsets, TEXT):
        block = LOWERED[data[offsets[first]:offsets[last]]]
        words, row, start = split_words(block, offsets[first:last + 1] - offsets[first], INSIDE)
        coded = words.dictionary_encode()
        piece = np.searchsorted(np.flatnonzero(BREAKS[block]), start)
        path = np.full((len(words), LONGEST + 1), -1, np.int32)
        path[:, 0] = row + first
        path[:, 1] = coded.indices.to_numpy()
        for ahead in range(1, LONGEST):
            same = (piece[ahead:] == piece[:-ahead]) & (row[ahead:] == row[:-ahead])
            path[:len(same), ahead + 1] = np.where(same, path[ahead:, 1], -1)
        yield coded.dictionary, path


def _sample(step: int):
    """Every ``step``-th sequence."""
    def run(batches):
        for batch in batches:
            for words, path in _sequences(batch.column(0), batch.column(1)):
                path = path[::step]
                names = [words.take(pa.array(p[p >= 0])).to_pylist() for p in path[:, 1:]]
                yield pa.record_batch([batch.column(0).take(pa.array(path[:, 0])), pa.array(names, pa.list_(pa.binary()))], names=["lang", "words"])
    return run


def _automata(borders):
    """``(lang, text)`` -> one automaton per block of texts and range between ``borders``."""
    def run(batches):
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            for words, path in _sequences(batch.column(0), batch.column(1)):
                path[:, 0] = lang.indices.to_numpy()[path[:, 0]]
                # number all names in their order, those of the borders included
                langs, of_lang = _in_order(lang.dictionary, [b[0] for b in borders.value])
                words, of_word = _in_order(words, [w for b in borders.value for w in b[1]])
                path = np.column_stack([of_lang[path[:, 0]], np.where(path[:, 1:] < 0, np.int32(-1), of_word[path[:, 1:]])])
                size = max(len(langs), len(words)) + 2
                path, weights = order_paths(path, np.ones(len(path), np.int64))
                high, low = _keys(path, size)
                cuts, at = [0], len(lang.dictionary)
                marks = np.full((len(borders.value), LONGEST + 1), -1)
                left = iter(of_word[len(of_word) - sum(len(b[1]) for b in borders.value):].tolist())
                for i, (_, names) in enumerate(borders.value):
                    marks[i, 0] = of_lang[at + i]
                    marks[i, 1:len(names) + 1] = [next(left) for _ in names]
                for h, l in zip(*_keys(marks, size)):
                    start, end = np.searchsorted(high, h), np.searchsorted(high, h, "right")
                    cuts.append(start + int(np.searchsorted(low[start:end], l)))
                cuts.append(len(path))
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    if start < end:
                        part = path[start:end]
                        used, code = np.unique(part[:, 1:], return_inverse=True)
                        code = code.reshape(-1, LONGEST) - (used[0] < 0)
                        automaton = Automaton.build(langs, words.take(pa.array(used[used >= 0])), np.column_stack([part[:, 0], code]), weights[start:end])
                        yield pa.record_batch([pa.array([i]), pa.array([automaton.pack()])], names=["range", "automaton"])
    return run


def _in_order(names: pa.Array, more: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct names sorted, and the place of each given one among them."""
    coded = pa.concat_arrays([names.cast(pa.large_binary()), pa.array(more, pa.large_binary())]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def unite(automata: list[Automaton]) -> Automaton:
    """One automaton with the sequences of all, their weights summed up."""
    names = []
    for kind in ("langs", "words"):
        coded = pa.concat_arrays([getattr(a, kind) for a in automata]).dictionary_encode()
        ends = np.cumsum([0, *(len(getattr(a, kind)) for a in automata)])
        names.append((coded.dictionary, coded.indices.to_numpy(), ends))
    (langs, lang, lang_at), (words, word, word_at) = names
    found, weights = [], []
    for i, automaton in enumerate(automata):
        path, weight = automaton.paths()
        named = np.where(path[:, 1:] < 0, -1, word[path[:, 1:] + word_at[i]] if len(word) else -1)
        found.append(np.column_stack([lang[path[:, 0] + lang_at[i]], named]).astype(np.int32))
        weights.append(weight)
    return Automaton.build(langs, words, *order_paths(np.concatenate(found), np.concatenate(weights).astype(np.int64)))


def _count(borders, least: int):
    """The counts of a range's phrases: those of ``least`` and more, and those that may go on in another range."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        united = unite([Automaton.unpack(x) for x in table["automaton"].to_pylist()])
        out = []
        open_states = [united.states_of(*border) for border in borders.value[max(key[0].as_py() - 1, 0):key[0].as_py() + 1]]
        path = np.empty((1, 0), np.int32)
        for depth, (total, symbol, parent) in enumerate(zip(united.counts(), united.symbols, united.parents)):
            path = np.column_stack([path[parent], symbol])
            wanted = total >= (least if depth else 0)
            wanted[[states[depth] for states in open_states if len(states) > depth]] = True
            named = path[wanted]
            words = [united.words.take(pa.array(named[:, i])).cast(pa.binary()).cast(pa.string()) for i in range(1, depth + 1)]
            phrase = pc.binary_join_element_wise(*words, " ") if words else pa.repeat(pa.scalar(""), len(named))
            lang = united.langs.take(pa.array(named[:, 0])).cast(pa.binary()).cast(pa.string())
            out.append(pa.table({"lang": lang, "size": np.full(len(named), depth), "phrase": phrase, "n": total[wanted]}))
        return pa.concat_tables(out)
    return run


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, size, phrase, n)``: occurrences of phrases of up to four words; ``size`` 0 counts the language's words."""
    spark = documents.sparkSession
    texts = documents.select(F.encode(F.coalesce("lang", F.lit("und")), "UTF-8").alias("lang"), text_bytes().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // RANGE)
    borders = []
    if ranges > 1:
        part = texts.sample(min(1.0, SAMPLED_TEXT / size), seed=2)
        step = max(1, min(size, SAMPLED_TEXT) // (6 * SAMPLED))
        sample = sorted((bytes(r.lang), [bytes(w) for w in r.words]) for r in part.mapInArrow(_sample(step), "lang binary, words array<binary>").toLocalIterator())
        borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    borders = spark.sparkContext.broadcast(borders)
    automata = texts.mapInArrow(_automata(borders), "range long, automaton binary")
    counted = automata.groupBy("range").applyInArrow(_count(borders, least), "lang string, size long, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """``documents(text, lang)`` -> ``(lang, rank, phrase, a, l, r, n, score)``, the ``top`` phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks. A phrase
    of 2 to 4 words with ``a`` occurrences is cut in two where the parts, with ``l`` and ``r`` occurrences, explain it best; its
    ``score`` is the share of them that it takes up. Phrases that mostly stand within one longer phrase are left out.
    ``n`` is the number of words of the language. A null language is ``und``; null and empty texts hold no words."""
    counts = store(phrase_counts(documents, least), "phrases")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    known = lambda part, n: counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)))
            .withColumn("left", joined(F.lit(1), F.col("k"))).withColumn("right", joined(F.col("k") + 1, F.col("size")))
            .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]))
    score = F.expr(f"(cast({SCALE} as decimal(10)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), at -> array_join(slice(words, at, n), ' '))))"))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    part, whole = COVERED
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * whole < F.col("a") * part))
    words = counts.where("size = 0").select("lang", F.col("n"))
    rows = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, bucket_on=["phrase"])
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, over all stored documents."""
    return collocations(read_documents(spark, data_dir))
