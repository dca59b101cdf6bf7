"""Token counts of whole texts, by a transducer compiled from a BPE tokenizer.

The tokenizer's merges become a deterministic transducer over bytes whose transitions carry
the number of tokens that they add. A state holds, for each place where a token may still be
growing, the token before that place and how many tokens lay between; it is made when a text
first needs it. All words of a block take their steps together, as array look-ups.

Words never cross a space. So what a chunk of a text does to the state is a small map: the bytes
before its first space, the tokens between its first and last one, and the bytes after that.
Such maps are composed pairwise, in any grouping, so the chunks of giant texts are counted
in different tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nosewise.llm.tables import stored, tasks, with_package

#: Texts of more bytes are dealt to several tasks.
GIANT_BYTES = 1 << 22
CHUNK_BYTES = 1 << 19
#: The transducer is started anew when it has so many states, so its memory stays bounded.
MOST_STATES = 1 << 18
#: Stands for a special token. This byte is in no UTF-8 text.
SPECIAL = b"\xff"
#: With fewer words left, their steps are taken one by one.
FEW = 24
LETTER, DIGIT, OTHER, SPACE = range(4)
_COMPOSED = re.compile("[^\0-\u02ff]")


class Merges:
    """The merge rules of a BPE model whose words end in a symbol of their own.

    Symbols 0 to 255 are bytes, 256 to 511 bytes that end a word, and further ones merged tokens.
    """

    def __init__(self, pairs: list[list[str]], end: str, byte_of: dict[str, int]) -> None:
        known = {c + e: b + 256 * bool(e) for c, b in byte_of.items() for e in ("", end)}
        self.spelt: list[tuple[int, ...]] = [(i,) for i in range(512)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in pairs:
            a, b = known[left], known[right]
            self.merged[a, b] = known[left + right] = len(self.spelt)
            self.spelt.append(self.spelt[a] + self.spelt[b])
        self.pairs: dict[tuple[int, int], bool] = {}

    def tokens(self, symbols: tuple[int, ...]) -> list[int]:
        """The tokens that the rules make of some symbols, earlier rules first."""
        out, rules = list(symbols), self.merged
        while len(out) > 1:
            rule, at = min((rules.get(pair, 1 << 40), i) for i, pair in enumerate(zip(out, out[1:])))
            if rule == 1 << 40:
                break
            out[at:at + 2] = [rule]
        return out

    def adjoin(self, left: int, right: int) -> bool:
        """Do two tokens stay apart when they stand side by side? `left` is -1 at the start of a word."""
        if (found := self.pairs.get((left, right))) is None:
            both = [right] if left < 0 else [left, right]
            found = self.pairs[left, right] = self.tokens(sum((self.spelt[t] for t in both), ())) == both
        return found


class Transducer:
    """States and transitions of words, made when first needed.

    A state is a set of (node, token, count): since a place where `token` ended, the bytes read lead
    to `node` of the trie of all tokens, and up to that place there were `count` more tokens than up
    to now. Exactly one token can end at each byte so that it and its neighbour stay apart.
    """

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.trie: list[dict[int, int]] = [{}]
        self.token = [-1]
        for t, spelt in enumerate(merges.spelt):
            node = 0
            for s in spelt:
                if s not in self.trie[node]:
                    self.trie[node][s] = len(self.trie)
                    self.trie.append({})
                    self.token.append(-1)
                node = self.trie[node][s]
            self.token[node] = t
        self.clear()

    def clear(self) -> None:
        self.column = np.zeros(512, np.int64)  # of each symbol met so far
        self.states: dict[tuple, int] = {}
        self.items: list[tuple] = []
        self.next = np.full((1024, 32), -1, np.int32)  # next state, and below it the tokens added
        self.added = np.zeros((1024, 32), np.int8)
        self.state(((0, -1, 0),))

    def state(self, items: tuple) -> int:
        if (found := self.states.get(items)) is None:
            found = self.states[items] = len(self.items)
            self.items.append(items)
            if found == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.added = np.concatenate([self.added, np.zeros_like(self.added)])
        return found

    def compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Work out one transition: the state it leads to, and how many tokens it adds."""
        grown, last = [], None
        for node, before, count in self.items[state]:
            node = self.trie[node].get(symbol)
            if node is None:
                continue
            if self.trie[node]:
                grown.append((node, before, count))
            if last is None and (t := self.token[node]) >= 0 and self.merges.adjoin(before, t):
                last, more = t, count + 1
        if not self.column[symbol]:
            self.column[symbol] = self.column.max() + 1
            if self.column[symbol] == self.next.shape[1]:
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)], axis=1)
                self.added = np.concatenate([self.added, np.zeros_like(self.added)], axis=1)
        to = 0 if symbol > 255 else self.state((*((n, b, c - more) for n, b, c in grown), (0, last, 0)))
        at = state, self.column[symbol]
        self.next[at], self.added[at] = to, more
        return to, more

    def counts(self, x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many tokens each word x[begin:end] has."""
        if len(self.items) > MOST_STATES:
            self.clear()
        total, state = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        lane = np.argsort(begin - end, kind="stable")  # long words first, so those left are always in front
        at, left = begin[lane], (end - begin)[lane]
        step = 0
        while (n := int(np.searchsorted(-left, -step))) > FEW:
            symbol = x[at[:n] + step] + 256 * (left[:n] == step + 1)
            now = state[:n]
            to = self.next[now, self.column[symbol]]
            for key in np.unique(now[to < 0] * 512 + symbol[to < 0]).tolist():
                self.compile(key >> 9, key & 511)
            column = self.column[symbol]
            total[:n] += self.added[now, column]
            state[:n] = self.next[now, column]
            step += 1
        for i in range(n):
            now, more = int(state[i]), 0
            word = x[at[i] + step:at[i] + left[i]].tolist()
            word[-1] += 256
            for symbol in word:
                column = self.column[symbol]
                to, new = int(self.next[now, column]), int(self.added[now, column])
                if to < 0:
                    to, new = self.compile(now, symbol)
                now, more = to, more + new
            total[i] += more
        out = np.empty_like(total)
        out[lane] = total
        return out


class Counter:
    """Counts tokens as the library does for one tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        library = Tokenizer.from_file(path)
        model = json.loads(library.to_str())
        letters = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0][-1]: b for b in range(128)}
        rest = [c for c in ByteLevel.alphabet() if c not in letters]
        # Bytes from 128 stand for themselves where they print, and else for letters from U+0100 in order.
        same = {c: ord(c) for c in rest if ord(c) < 256}
        others = sorted(c for c in rest if ord(c) > 255)
        letters |= same | dict(zip(others, sorted({*range(128, 256)} - {*same.values()})))
        self.transducer = Transducer(Merges(model["model"]["merges"], model["model"]["end_of_word_suffix"], letters))
        self.library, self.normal = library, library.normalizer.normalize_str
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")
        self.kinds = np.full(0x110000, 9, np.uint8)

    def stream(self, text: str) -> bytes:
        """The normalised text in UTF-8, with special tokens as words of their own."""
        return b" \xff ".join(map(self.normalised, self.special.split(text) if "<|" in text else [text]))

    def normalised(self, text: str) -> bytes:
        # Below U+0300 nothing is composed, and lower case doesn't depend on the place in a word.
        return (self.normal(text) if _COMPOSED.search(text) else text.lower()).encode()

    def kind(self, code: int) -> int:
        """A character's kind, as the library splits texts: see how it parts the character from itself and a letter."""
        split, c = self.library.pre_tokenizer.pre_tokenize_str, chr(code)
        twice = len(split(c + c))
        return SPACE if not twice else DIGIT if twice == 2 else LETTER if len(split("a" + c)) == 1 else OTHER

    def words(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of a stream begin and end: runs of letters, single digits, runs of other signs, and 's and the like."""
        lead = np.flatnonzero((x & 0xC0) != 0x80)
        code = x[lead].astype(np.int64)
        wide = np.flatnonzero((code >= 0xC0) & (code < 0xFF))
        if len(wide):
            first, at = code[wide], lead[wide]
            low = [x[np.minimum(at + i, len(x) - 1)].astype(np.int64) & 0x3F for i in (1, 2, 3)]
            code[wide] = np.where(first < 0xE0, (first & 0x1F) << 6 | low[0], np.where(
                first < 0xF0, (first & 0xF) << 12 | low[0] << 6 | low[1], (first & 7) << 18 | low[0] << 12 | low[1] << 6 | low[2]))
        kind = self.kinds[code]
        for c in np.unique(code[kind == 9]).tolist():
            self.kinds[c] = self.kind(c)
        kind = self.kinds[code]
        before = np.r_[np.uint8(SPACE), kind[:-1]]
        starts = (kind != before) | (kind == DIGIT)
        signs = np.flatnonzero((code == 39) & (before != OTHER))
        if len(signs):
            near = np.r_[code, 0, 0, 0]
            a, b = near[signs + 1], near[signs + 2]
            short = np.isin(a, [*b"stmd"])
            long = ~short & ((np.isin(a, [*b"rv"]) & (b == 101)) | ((a == 108) & (b == 108)))
            starts[signs[short | long] + 1] = False
            after = np.r_[signs[short] + 2, signs[long] + 3]
            starts[after[after < len(starts)]] = True
        starts = np.flatnonzero(starts)
        edge = np.r_[lead, len(x)]
        begin, end = edge[starts], edge[np.r_[starts[1:], len(lead)]]
        words = kind[starts] != SPACE
        return begin[words], end[words]

    def totals(self, streams: list[bytes]) -> np.ndarray:
        """How many tokens each stream has."""
        x = np.frombuffer(b" ".join(streams) + b" ", np.uint8)
        edges = np.cumsum([0, *(len(s) + 1 for s in streams)])
        total = np.zeros(len(streams), np.int64)
        if len(x) == len(streams):
            return total
        begin, end = self.words(x)
        plain = x[begin] != SPECIAL[0]
        counts = np.ones(len(begin), np.int64)
        counts[plain] = self.transducer.counts(x, begin[plain], end[plain])
        upto = np.r_[0, np.cumsum(counts)][np.searchsorted(begin, edges)]
        return np.diff(upto)


counter = lru_cache(2)(Counter)


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    known = counter(path)
    for batch in batches:
        streams = [known.stream(t.as_py() or "") for t in batch.column(1)]
        totals, first, size = [np.zeros(0, np.int64)], 0, 0
        for i, s in enumerate(streams, 1):
            size += len(s)
            if size > CHUNK_BYTES or i == len(streams):
                totals.append(known.totals(streams[first:i]))
                first, size = i, 0
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(totals))], ["id", "n_tokens"])


def _chunks(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    """The streams of giant texts in pieces of `size` bytes, cut anywhere."""
    known = counter(path)
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            stream = known.stream(text.as_py())
            for k, at in enumerate(range(0, len(stream), size)):
                yield pa.RecordBatch.from_pylist([{"row": row, "chunk": k, "part": stream[at:at + size]}])


def _maps(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """What each chunk does: its bytes before the first space, the tokens between, and its bytes after the last one.

    A chunk without a space has no tokens yet and is all `head`.
    """
    known = counter(path)
    for batch in batches:
        heads, inner, tails = [], [], []
        for part in batch.column(2).to_pylist():
            head, space, rest = part.partition(b" ")
            middle, _, tail = rest.rpartition(b" ")
            heads.append(head)
            inner.append(int(known.totals([middle])[0]) if space else None)
            tails.append(tail)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(heads, pa.binary()), pa.array(inner, pa.int64()), pa.array(tails, pa.binary())],
            ["row", "chunk", "head", "inner", "tail"])


def _composed(table: pa.Table, path: str) -> pa.Table:
    """Compose a text's maps in their order, neighbours in pairs, until one is left."""
    known = counter(path)
    maps = [(m["head"], m["inner"], m["tail"]) for m in table.sort_by("chunk").to_pylist()]
    while len(maps) > 1:
        pairs = list(zip(maps[::2], maps[1::2]))
        joints = known.totals([left[2] + right[0] if left[1] is not None and right[1] is not None else b"" for left, right in pairs])
        odd = maps[-1:] if len(maps) % 2 else []
        maps = [
            (a + b, m, c) if n is None else (a, n, d + b) if m is None else (a, n + m + int(joint), c)
            for ((a, n, d), (b, m, c)), joint in zip(pairs, joints)] + odd
    head, inner, tail = maps[0]
    return pa.table({"row": table["row"][:1], "n_tokens": [int(known.totals([head, tail]).sum()) + (inner or 0)]})


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 giant_bytes: int = GIANT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How many tokens each whole text has: the id column, n_bytes (in UTF-8) and n_tokens.

    `tokenizer` is the path, on every machine, of a `tokenizers` JSON file with a BPE model whose words end in
    a suffix. Counts equal the library's without begin and end tokens; special tokens inside texts count as one.
    Null and empty texts have none. Ids may repeat or be null, each row has its own count, and an empty table
    gives an empty one. Texts above `giant_bytes` are counted in chunks that different tasks take.
    """
    spark, kind = with_package(docs.sparkSession), docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    row = StructType().add("id", StructType().add("n_bytes", "long").add("id", kind)).add("n_tokens", "long")
    small = texts.where(size <= giant_bytes).select(F.struct(size.alias("n_bytes"), "id").alias("id"), "text") \
        .mapInArrow(partial(_counted, path=tokenizer), row).select("id.id", "id.n_bytes", "n_tokens")
    giants = stored(texts.where(size > giant_bytes).withColumn("row", F.monotonically_increasing_id()), "giants")
    parts = giants.select("row", "text").mapInArrow(
        partial(_chunks, path=tokenizer, size=chunk_bytes), "row long, chunk long, part binary")
    counts = parts.repartition(tasks(spark), "row", "chunk").mapInArrow(
        partial(_maps, path=tokenizer), "row long, chunk long, head binary, inner long, tail binary") \
        .groupBy("row").applyInArrow(lambda maps: _composed(maps, tokenizer), "row long, n_tokens long")
    large = giants.select("row", "id", size.alias("n_bytes")).join(counts, "row").select("id", "n_bytes", "n_tokens")
    return small.unionByName(large).withColumnRenamed("id", id_col)
