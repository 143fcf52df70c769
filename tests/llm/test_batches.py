"""Check that rebatching bounds the batch size and preserves all rows for any input batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.batches import rebatch_by_text_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.integers(0, 3000).map("x".__mul__))))
def test_rebatch_preserves_rows_and_respects_byte_budget(batches):
    record_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_bytes(record_batches, budget=2000)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(
        len(texts) == 1 or sum(len(text or "") for text in texts) <= 2000
        for texts in rebatched
    )
