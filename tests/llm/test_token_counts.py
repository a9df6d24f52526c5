import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewright.llm.token_counts import count_tokens, list_token_files


def reference_counts(tokens, separator):
    counts, start = [], 0
    for offset, token in enumerate(tokens):
        if token == separator:
            counts.append((len(counts), start, offset - start, True))
            start = offset + 1
    return counts + [(len(counts), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 22)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, at_any_size, dtype, block_tokens
):
    rng, separator = np.random.default_rng(0), 0x0101
    files = {
        "mixed.bin": rng.choice([1, 0x0100, 0x0001, separator], 500).tolist(),
        "one long #1 100%.bin": [5] * 700 + [separator],
        "separators.bin": [separator] * 20,
        "unterminated.bin": [3] * 30,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "mixed.bin")
        )
    rows = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, dtype, block_tokens
    ).collect()
    actual = sorted((row.path.rsplit("/", 1)[1], *row[1:]) for row in rows)
    assert actual == sorted(
        (name, *count)
        for name in files
        for count in reference_counts(files[name], separator)
    )


def test_handles_edge_case_and_empty_file_listings(frame, tmp_path):
    path = tmp_path / "tokens.bin"
    path.write_bytes(np.array([4, 4, 0], "<u2").tobytes())
    files_df = frame(
        "path string, length long",
        (str(path), 6),
        (str(path), 6),
        (None, 4),
        ("absent", None),
    )
    files_df = files_df.withColumns({"start": lit("x"), "tokens": lit("y")})
    assert count_tokens(files_df, 0).collect() == [(str(path), 0, 0, 2, True)]
    assert count_tokens(files_df.limit(0), 0).collect() == []
