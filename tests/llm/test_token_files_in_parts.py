"""Token files are counted the same in however many parts Spark reads them."""

import random

import numpy as np
import pytest

from spendkit.llm.token_counts import separator_blocks, token_counts


def counted(tokens: list[int], end_id: int) -> list[tuple]:
    """(doc_no, start, n_tokens, complete) by a walk over the tokens."""
    found, start = [], 0
    for place, token in enumerate(tokens):
        if token == end_id:
            found.append((len(found), start, place - start, True))
            start = place + 1
    return found + ([(len(found), start, len(tokens) - start, False)] if start < len(tokens) else [])


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("end_id", "token_bytes", "block_tokens"),
    [
        (50256, 2, 1 << 20),
        (0xAAAA, 2, 5),  # also found between two tokens that hold its byte
        (0xBFEF, 2, 1 << 20),
        (50256, 4, 1 << 20),  # its last byte is found in it twice
        (0, 4, 2),
        (7, 1, 3),
    ],
)
def test_parts_of_a_file(spark, tmp_path, small_parts, end_id, token_bytes, block_tokens):
    draw = random.Random(end_id + token_bytes)
    end = end_id.to_bytes(token_bytes, "little")
    kind = f"<u{token_bytes}"
    alike = [int.from_bytes(bytes(draw.choice(end + b"\x01") for _ in range(token_bytes)), "little") for _ in range(20)]
    # Bytes that a text reader takes for a byte-order mark.
    marked = np.frombuffer(b"\xef\xbb\xbf" + end[-1:] + end * 3, kind).tolist()
    files = {
        "mixed": [draw.choice([end_id, *alike]) for _ in range(900)],
        "marked": marked + [draw.choice([end_id, *alike]) for _ in range(300)],
        "one": [end_id + 1] * 400,
        "ends": [end_id] * 200,
        "none": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.asarray(tokens, kind).tobytes())
    blocks = separator_blocks(spark, str(tmp_path), end_id, token_bytes, block_tokens)
    got = {name: [] for name in files}
    for r in token_counts(blocks).orderBy("doc_no").collect():
        got[r.file.rsplit("/", 1)[1]].append((r.doc_no, r.start, r.n_tokens, r.complete))
    assert got == {name: counted(tokens, end_id) for name, tokens in files.items()}
    assert blocks.where("file like '%mixed'").count() > 5


def test_spare_bytes_are_an_error(spark, tmp_path):
    (tmp_path / "odd").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="does not hold whole tokens of 2 bytes"):
        token_counts(separator_blocks(spark, str(tmp_path), 1, 2)).collect()
