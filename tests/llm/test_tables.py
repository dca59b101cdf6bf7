import pyarrow as pa

from nosewise.llm.repeats import _characters
from nosewise.llm.tables import SMALL_BYTES, small_batches


def test_small_batches_keep_all_rows_in_order():
    texts = [None, "", "é" * 3 * SMALL_BYTES, *(f"{i} " + "some text " * 500 for i in range(1000)), None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    for rows in (batch, batch.slice(3, 900)):
        parts = list(small_batches(iter([rows, rows.slice(0, 0)])))
        assert len(parts) > 3
        assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([rows]))


def test_large_batches_of_texts_leave_a_task_in_small_ones():
    texts = [f"{i} " + "some text " * 500 for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([
        pa.array(range(2000)), pa.array([5000] * 2000), pa.array([t.encode() for t in texts]),
        pa.array([[]] * 2000, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
        ["id", "n_bytes", "kept_text", "removed"])
    found = list(_characters(iter([batch])))
    assert max(b.nbytes for b in found) < 2 * SMALL_BYTES
    assert [t for b in found for t in b.column("text").to_pylist()] == texts
