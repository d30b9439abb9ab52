import numpy as np
import pyarrow as pa

from marketfold.llm.similar_sets import _links_in_blocks


def test_a_set_in_several_blocks_is_unpacked_once_and_linked_within_its_blocks():
    texts = {b"a": "abcdefghij", b"b": "abcdefghix", b"c": "abcdefghiz", b"d": "vwxyz"}
    unpacked = []

    def letters(column: pa.Array) -> list[np.ndarray]:
        unpacked.extend(column.to_pylist())
        return [np.unique(np.frombuffer(text.encode(), np.uint8)).astype(np.uint64) for text in column.to_pylist()]

    # Block 1 holds a, b and d; block 2 holds a, c and d; c and d stand apart in block 3.
    rows = [(1, b"a", True), (1, b"b", False), (1, b"d", False), (2, b"c", False), (2, b"a", True), (2, b"d", True)]
    rows += [(3, b"c", False), (3, b"d", True)]
    group = pa.table(
        {
            "block": pa.array([block for block, _, _ in rows], pa.int64()),
            "set_key": pa.array([key for _, key, _ in rows], pa.binary()),
            "component": pa.array([key for _, key, _ in rows], pa.binary()),
            "items": [texts[key] for _, key, _ in rows],
            "asks": [asks for _, _, asks in rows],
        }
    )
    links = _links_in_blocks(group, 80, letters).to_pylist()
    assert sorted((link["a"], link["b"]) for link in links) == [(b"a", b"b"), (b"a", b"c")]
    assert sorted(unpacked) == sorted(texts.values())
