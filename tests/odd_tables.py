"""Synthetic edge-case rows to append to the sample tables."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from understory.sources.tables import SCHEMAS

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 7,
    [1.0] * 9,
    [None] * 8,
    [nan] * 8,
    [inf] * 8,
    [-inf] * 8,
]
MONDAY = datetime(2025, 3, 10, tzinfo=UTC)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
TWELVE_TSV_FIELDS = "\t1" * 12


def offset_vector(offset, base=0.0):
    """Return a vector filled with ``base``, with ``offset`` added to its first coordinate."""
    return [base + offset] + [base] * 7


# Vectors exactly one radius from each other or from the all-zero center, plus duplicates and a signed zero.
BOUNDARY_VECTORS = [
    offset_vector(x)
    for x in (-0.0, 0.0, 1.0, 19.75, 20.0, 20.0, 30.0, 30.25, 0.49999999999999994)
]

TSV_LINES = [
    "1.50" + TWELVE_TSV_FIELDS,
    " +1.5e0 " + TWELVE_TSV_FIELDS + "\t\t",
    "-0" + TWELVE_TSV_FIELDS,
    ".0" + TWELVE_TSV_FIELDS,
    "5." + TWELVE_TSV_FIELDS,
    *(
        invalid + TWELVE_TSV_FIELDS
        for invalid in (".", "1e", "1d", "0x1p3", "١", "1e999", "9" * 400, "", "1 2")
    ),
    "1" + TWELVE_TSV_FIELDS + " ",
    "\t\t",
    " ",
]

CSV_LINES = ["1,2,,", ",1,2", '"1",2', "1\t2", "1,,2"]

PROFILE_TEMPLATE = "30\t{city}\t{tenure}\tpro\t1\t2\tphone\tR\t0\t3\tweb\t0\t0\t\\N\t"

EDGE_CASE_ROWS = {
    "points": [
        *((-100 + i, None, -1, vector) for i, vector in enumerate(BOUNDARY_VECTORS)),
        *((-50 + i, 7, 7, vector) for i, vector in enumerate(INVALID_VECTORS)),
        (-1, 8, 8, offset_vector(20.0)),
        (2**62, 9, 8, offset_vector(2.5, base=390.0)),
        (2**62 + 1, 9, 8, [3e9, 2147483646.5]),
    ],
    "point_feed": [
        *[(-1, -100, MONDAY - TICK, MONDAY - TICK + DAY, offset_vector(0.0))] * 3,
        (-2, -100, MONDAY, MONDAY + DAY + TICK, offset_vector(0.0, base=50.0)),
        (-3, -100, MONDAY, MONDAY - DAY, offset_vector(0.0, base=400.0)),
        (-4, -100, MONDAY + 2 * DAY, MONDAY + 2 * DAY, offset_vector(0.0)),
        (-5, -100, MONDAY + DAY, MONDAY + 50 * DAY, offset_vector(1.0)),
        (-6, None, None, MONDAY, offset_vector(-30.0)),
        *(
            (-20 + i, -99, MONDAY, MONDAY, vector)
            for i, vector in enumerate(INVALID_VECTORS)
        ),
    ],
    "point_pairs": [
        (-1, -100, -99),
        (-2, None, None),
        (-3, -98, -50),
        (-4, -98, -98),
        (-5, 0, -98),
    ],
    "point_labels": [
        (-98, " Éa "),
        (-98, "ÉA"),
        (-98, "éa"),
        (-97, "  "),
        (-97, None),
        (-50, "x"),
    ],
    "places": [
        (-1, "hub", [5000.0, 0.0]),
        (-2, "hub", [5000.0, -0.0]),
        (-3, "home", [5007.0, 0.0]),
        (-4, "hub", [5014.0, 0.0]),
        (-5, "Home", [5003.0, 0.0]),
        (-6, "home", [-9e6, 9e6]),
        (-7, "home", [nan, 1.0]),
        (-8, None, None),
    ],
    "place_shards": [(-1, None), (-3, -1), (-4, -1), (-99, -1)],
    "tsv_lines": [(-1, 2 * i, line) for i, line in enumerate(TSV_LINES)] + [(3, 5, "")],
    "csv_lines": [(-1, i, line) for i, line in enumerate(CSV_LINES)],
    "profile_lines": [
        (-1, PROFILE_TEMPLATE.format(city="o'hara ${x} `a`", tenure=" 1e1 ")),
        (-2, PROFILE_TEMPLATE.format(city="o'hara_${x}_`a`", tenure="4")),
        (-3, PROFILE_TEMPLATE.format(city="only on a skipped profile", tenure="1f")),
        (-4, PROFILE_TEMPLATE.format(city="\U0001f332", tenure="4")),
        (-5, PROFILE_TEMPLATE.format(city="～", tenure="4")),
        (-6, PROFILE_TEMPLATE.format(city="\\N", tenure="4")),
        (-7, ""),
    ],
    "attribute_lines": [
        (17, " ,1,1"),
        (18, "City,1,1"),
        (19, "plan,1,01"),
        (40, "no.field,1,1"),
    ],
    "centers": [
        ("live", 99, [nan] * 8),
        ("start", -7, [1.0]),
        ("a/b c+d%20", 5, [0.1, 1e-320, 1.7976931348623157e308]),
        ("007", 0, offset_vector(1.0)),
        ("", 0, [-0.0]),
        ("void", 0, []),
    ],
    "run_requests": [
        (-1, 10**9),
        (-2, 2, 1, nan),
        (-3, 2, 1, 0.0, 1, inf, 1.0),
        (-4, 2, 1, 0.0, 1, nan, 1.0),
        (-5, 1, 3, 0.0, 1, 5.0, 0.0),
    ],
    "events": [(-1, None, None, "click", 0.0, ""), (-2, None, -5, "Click", 0.0, "")],
    "embeddings": [(-1, [0.0] * 64, 1), (-2, [nan] * 64, 2), (-3, [0.125] * 64, None)],
    "orders": [(-1, 1, None, 0.0, None, "1 URGENT.`x`"), (-2, 1, "f", 0.0, None, None)],
    "lineitem": [
        (-1, 1, 1, None, 1.0, 0.0, -1.0, 0.0),
        (-1, 1, 1, 1, nan, 0.0, 0.0, 0.0),
        (-1,),
    ],
}


def write(source_dir, output_dir):
    """Copy the tables in ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
