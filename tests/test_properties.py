"""Properties of the code that runs inside tasks, on generated input. The damaged files are made up for the tests."""

import contextlib
import io
import math
import zipfile

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.operators.kernels import nearest_sets
from clinlake.sources.xlsx import DECODE_ERRORS, Workbook
from tests.spreadsheets import StyledNumber, workbook

VALID_WORKBOOK = workbook(
    {"visits": [["id", "day"], [1, StyledNumber(45_000, 2)], [True, "x"]]}
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def decode(content: bytes) -> None:
    with contextlib.suppress(*DECODE_ERRORS):
        book = Workbook(content)
        for _, part in book.sheets:
            list(book.rows(part))


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.integers(0, len(VALID_WORKBOOK) - 1), st.integers(0, 255), max_size=8
    )
)
def test_a_damaged_archive_raises_only_decode_errors(changed_bytes):
    decode(
        bytes(
            changed_bytes.get(index, byte) for index, byte in enumerate(VALID_WORKBOOK)
        )
    )


@HYPOTHESIS_SETTINGS
@given(st.data())
def test_damaged_xml_raises_only_decode_errors(data):
    intact = zipfile.ZipFile(io.BytesIO(VALID_WORKBOOK))
    parts = {name: intact.read(name) for name in intact.namelist()}
    name = data.draw(st.sampled_from(sorted(parts)))
    start = data.draw(st.integers(0, len(parts[name])))
    patch = data.draw(st.text('abrst019-"<>/', max_size=3)).encode()
    parts[name] = (
        parts[name][:start]
        + patch
        + parts[name][start + data.draw(st.integers(0, 3)) :]
    )
    with zipfile.ZipFile(damaged := io.BytesIO(), "w") as archive:
        for part in parts.items():
            archive.writestr(*part)
    decode(damaged.getvalue())


TERM_SETS = st.sets(st.sampled_from("abcde")).map(sorted)
LABELS = st.tuples(st.integers(0, 3), TERM_SETS)


@HYPOTHESIS_SETTINGS
@given(st.lists(TERM_SETS, max_size=5), st.lists(LABELS, max_size=6), st.integers(1, 3))
def test_the_inverted_index_ranks_like_comparing_every_pair(queries, labels, k):
    def ranking(query: list[str]) -> list[dict]:
        best = {}
        for label, terms in labels:
            score = round(
                len(set(query) & set(terms)) / math.sqrt(len(query) * len(terms) or 1),
                6,
            )
            best[label] = max(score, best.get(label, 0.0))
        order = sorted(best, key=lambda label: (-best[label], label))
        return [{"label": label, "score": best[label]} for label in order[:k]]

    term_lists = pa.list_(pa.string())
    schema = pa.schema({"label": pa.int32(), "embedding": term_lists})
    candidates = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    assert nearest_sets(
        pa.array(queries, term_lists), candidates, k
    ).to_pylist() == list(map(ranking, queries))
