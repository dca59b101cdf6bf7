import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nosewise.llm.packing import best_fit, pack, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é1'.\n\t  \x1c <|s日"), max_size=40))
def test_ids_equal_the_tokenizers(text):
    for t in (text, text + "<|endoftext|> x"):
        assert np.frombuffer(words(PATH).ids(t), "<u4").tolist() == TOKENIZER.encode(t, add_special_tokens=False).ids


def one_by_one(sizes, capacity):
    room = []
    for s in sorted(sizes, reverse=True):
        fit = min((r for r in room if r >= s), default=None)
        if fit is None:
            room.append(capacity - s)
        else:
            room[room.index(fit)] -= s
    return len(room)


def test_moves_fill_as_few_sequences_as_packing_one_by_one():
    r = random.Random(1)
    for capacity in (7, 50, 300):
        sizes = [min(capacity, 1 + int(r.expovariate(6 / capacity))) for _ in range(800)]
        moves = best_fit(Counter(sizes), capacity)
        used = defaultdict(int)
        for n, count in Counter(sizes).items():
            own = sorted((m[1], m[2], m[3]) for m in moves.tolist() if m[0] == n)
            for (rank, sequence, offset), nxt in zip(own, [*own[1:], (count,)]):
                for k in range(nxt[0] - rank):
                    used[sequence + k] += n
        assert max(used.values()) <= capacity and sum(used.values()) == sum(sizes)
        assert len(used) == one_by_one(sizes, capacity)


def test_pieces_fill_sequences_without_gaps(spark):
    r = random.Random(2)
    texts = [None, "", "a", "word " * 3000, "x  y\n\nz " * 900, *[" ".join(r.choices(["this", "that", "tokén"], k=r.randint(1, 300))) for _ in range(300)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = pack(docs, PATH, capacity=256, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for x in rows:
        by_doc[x.doc_id].append(x)
        by_sequence[x.sequence_id].append(x)
        assert x.crc32 == zlib.crc32(x.ids) and len(x.ids) == 4 * x.length <= 4 * 256
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda x: x.piece)
        assert np.frombuffer(b"".join(x.ids for x in own), "<u4").tolist() == [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x.start for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
        assert all(x.length == 256 for x in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda x: x.offset)
        assert [x.offset for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
        assert own[-1].offset + own[-1].length <= 256
    assert pack(docs.limit(0), PATH).count() == 0
