import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from loanscope.llm.batches import rechunk_batches
from loanscope.llm.parcels import MessageBlock
from loanscope.llm.staging import ScratchTables
from loanscope.llm.words import TokenizedTexts
from loanscope.session import get_work_dir
from tests.llm.corpora import split_words

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@given(st.lists(st.tuples(st.integers(0, 5), LONGS, LONGS)))
def test_records_are_routed_unchanged_to_destination_blocks(records):
    destinations, *columns = np.array(records, np.int64).reshape(-1, 3).T
    messages = pa.Table.from_batches(
        [MessageBlock(9).send("pairs", destinations, *columns)]
    )
    assert messages["block"].to_pylist() == sorted(set(destinations))
    for row_index, block_id in enumerate(messages["block"].to_pylist()):
        block = MessageBlock(block_id, messages.slice(row_index, 1))
        assert block.columns("pairs", 2).T.tolist() == [
            [a, b] for dest, a, b in records if dest == block_id
        ]
        assert set(block.senders("pairs")) == {9}
        assert block.column("other").size == 0


@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aAÉ😀", max_size=12), min_size=1),
    st.booleans(),
)
def test_words_are_split_on_ascii_whitespace_only(texts, lower):
    tokens = TokenizedTexts.of(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:], lower
    )
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == [
        word for text in texts for word in split_words(text, lower)
    ]


def test_chunk_sizes_are_independent_of_input_batch_size():
    table = pa.table({"text": [b"x" * (37 * i % 500) for i in range(200)]})
    sizes = [
        [len(chunk) for chunk in rechunk_batches(table.to_batches(n), "text", 4000)]
        for n in (1, 7, 200)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 200 and len(sizes[0]) > 20
    )


def test_scratch_cleanup_removes_only_its_own_tables(spark):
    existing_names = {child.name for child in get_work_dir(spark).children()}
    with ScratchTables(spark, "test") as scratch:
        saved_df = scratch.save("numbers", spark.range(5))
        assert scratch.save("numbers", saved_df.filter("id > 1")).count() == 3
        (scratch_dir,) = (
            child
            for child in get_work_dir(spark).children()
            if child.name not in existing_names
        )
        assert len(scratch_dir.children()) == 1
    assert {child.name for child in get_work_dir(spark).children()} == existing_names
