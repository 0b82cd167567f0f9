"""Fingerprints for computing a paragraph-level diff between two versions of a document.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011), of a
text's paragraph digests. Subtracting two tables cell by cell cancels the shared paragraphs,
regardless of document length. The remaining digests are recovered by repeatedly peeling pure cells,
which hold a single digest. If the diff exceeds the table's capacity, both texts are sketched again
with twice as many cells.

A paragraph is a non-blank line. Crawled text has often lost its line breaks, so a paragraph also
ends at the first sentence boundary after 128 bytes. Paragraphs are compared as a multiset:
duplicates are counted and order is ignored.
"""

import re
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column

from emberline.llm.arrays import splitmix64
from emberline.llm.blocks import make_text_udf

DEFAULT_CELLS = 24

_PARAGRAPH_PATTERN = re.compile(rb".{128,}?[.!?] |.+")

# The table is split into equal-sized subtables, and each digest hashes to one cell in each.
_NUM_SUBTABLES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFF_SCHEMA = "removed: array<string>, added: array<string>, likeness: double"


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Return the text's Base64-encoded IBLT with `cells` cells.

    Null, empty and blank texts have the same fingerprint.
    """
    _validate_cell_count(cells)

    def fingerprint_batch(texts: list[bytes]) -> list[str]:
        return _encode_sketches(
            _build_sketches([_hash_paragraphs(text) for text in texts], cells)
        )

    return make_text_udf("fingerprint", fingerprint_batch, "string")(text)


def compare_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Compute `removed`, `added` and `likeness` (see `compare_versions`) from stored fingerprints.

    The result is null if the diff is too large to decode. A null fingerprint is treated as the
    fingerprint of an empty text.
    """
    _validate_cell_count(cells)

    def diff_batch(olds: list[bytes], news: list[bytes]) -> list[tuple | None]:
        return _diff_sketches(
            _decode_sketches(olds, cells), _decode_sketches(news, cells)
        )

    return make_text_udf("compare_fingerprints", diff_batch, f"struct<{_DIFF_SCHEMA}>")(
        old, new
    )


def compare_versions(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Fingerprint two texts of any length and return their diff as a struct.

    - `old_fingerprint`, `new_fingerprint`: the output of `fingerprint` for each text
    - `cells`: the table size at which decoding succeeded
    - `removed`, `added`: the sorted digests of paragraphs found only in the old or new version
    - `likeness`: the Jaccard similarity of their paragraphs; 1 if neither has any

    Null texts are treated as empty. Rows are compared independently, so duplicate rows, other
    columns and empty DataFrames need no special handling.
    """
    _validate_cell_count(cells)
    schema = f"struct<old_fingerprint: string, new_fingerprint: string, cells: int, {_DIFF_SCHEMA}>"
    return make_text_udf(
        "compare_versions", partial(_compare_fingerprint_batch, cells=cells), schema
    )(old, new)


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_SUBTABLES}")


def _compare_fingerprint_batch(
    olds: list[bytes], news: list[bytes], cells: int
) -> list[tuple]:
    versions = [[_hash_paragraphs(text) for text in texts] for texts in (olds, news)]
    tables = [_build_sketches(digests, cells) for digests in versions]
    results = list(zip(*map(_encode_sketches, tables), strict=True))
    pending = range(len(results))
    while pending:
        failed = []
        for row, diff in zip(pending, _diff_sketches(*tables), strict=True):
            if diff is None:
                failed.append(row)
            else:
                results[row] += (cells, *diff)
        pending, cells = failed, 2 * cells
        tables = [
            _build_sketches([digests[row] for row in pending], cells)
            for digests in versions
        ]
    return results


def _hash_paragraphs(text: bytes) -> list[int]:
    """Hash each paragraph with XXH64, seeded by occurrence index so that duplicates stay distinct."""
    paragraph_counts = Counter(filter(bytes.strip, _PARAGRAPH_PATTERN.findall(text)))
    return [
        xxhash.xxh64_intdigest(paragraph, occurrence)
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    ]


def _build_sketches(digest_lists: Sequence[list[int]], cells: int) -> np.ndarray:
    """Build one IBLT per list of digests."""
    tables = np.zeros((len(digest_lists), cells), _CELL_DTYPE)
    rows = np.repeat(
        np.arange(len(digest_lists)), np.fromiter(map(len, digest_lists), np.int64)
    )
    _insert(
        tables,
        rows,
        np.fromiter((d for digests in digest_lists for d in digests), np.uint64),
        1,
    )
    return tables


def _insert(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, counts: np.ndarray | int
) -> None:
    subtable_size = tables.shape[1] // _NUM_SUBTABLES
    checksums = _checksum(digests)
    hashes = splitmix64(digests)
    for subtable in range(_NUM_SUBTABLES):
        hashes = splitmix64(hashes)
        cells = rows, subtable * subtable_size + (hashes % subtable_size).astype(
            np.int64
        )
        np.add.at(tables["count"], cells, counts)
        np.bitwise_xor.at(tables["digests"], cells, digests)
        np.bitwise_xor.at(tables["checks"], cells, checksums)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests).astype(np.uint32)


def _diff_sketches(old: np.ndarray, new: np.ndarray) -> list[tuple | None]:
    """Subtract and peel each pair of tables, returning None for pairs that fail to decode."""
    residual = new.copy()
    residual["count"] -= old["count"]
    residual["digests"] ^= old["digests"]
    residual["checks"] ^= old["checks"]
    peeled = _peel(residual)
    is_decoded = (residual == np.zeros((), _CELL_DTYPE)).all(axis=1)
    old_counts = (old["count"].sum(axis=1) // _NUM_SUBTABLES).tolist()

    def build_diff(digest_counts: dict[int, int], old_count: int) -> tuple:
        removed = sorted(
            f"{digest:016x}" for digest, count in digest_counts.items() if count < 0
        )
        added = sorted(
            f"{digest:016x}" for digest, count in digest_counts.items() if count > 0
        )
        union_size = old_count + len(added)
        return (
            removed,
            added,
            (old_count - len(removed)) / union_size if union_size else 1.0,
        )

    return [
        build_diff(digest_counts, old_count) if decoded else None
        for digest_counts, old_count, decoded in zip(
            peeled, old_counts, is_decoded, strict=True
        )
    ]


def _peel(tables: np.ndarray) -> list[Counter]:
    """Peel pure cells in place until none remain, and return each table's signed digest counts."""
    peeled = [Counter() for _ in tables]
    for _ in range(tables.shape[1]):
        rows, cells = np.nonzero(np.abs(tables["count"]) == 1)
        candidates = tables[rows, cells]
        pure_idx = np.flatnonzero(
            _checksum(candidates["digests"]) == candidates["checks"]
        )
        if not pure_idx.size:
            break
        # Deduplicate by (row, digest), as a digest can be in several pure cells at once.
        dedup_keys = candidates["digests"][pure_idx] ^ splitmix64(
            rows[pure_idx].astype(np.uint64)
        )
        pure_idx = pure_idx[np.unique(dedup_keys, return_index=True)[1]]
        rows = rows[pure_idx]
        digests = candidates["digests"][pure_idx]
        counts = candidates["count"][pure_idx]
        _insert(tables, rows, digests, -counts)
        for row, digest, count in zip(
            rows, digests.tolist(), counts.tolist(), strict=True
        ):
            peeled[row][digest] += count
    return peeled


def _encode_sketches(tables: np.ndarray) -> list[str]:
    return [b64encode(table.tobytes()).decode() for table in tables]


def _decode_sketches(fingerprints: list[bytes], cells: int) -> np.ndarray:
    num_bytes = cells * _CELL_DTYPE.itemsize
    tables = [b64decode(text) or bytes(num_bytes) for text in fingerprints]
    if any(len(table) != num_bytes for table in tables):
        raise ValueError(f"expected fingerprints of {cells} cells")
    return np.frombuffer(b"".join(tables), _CELL_DTYPE).reshape(-1, cells)
