"""Small synthetic test tables covering every edge case that the feeds allow."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from epitally.schemas import CONTINENT, COUNTRY, REPORT_COLUMNS
from tests.support import (
    REPORT_ARROW_SCHEMA,
    REVISION_ARROW_SCHEMA,
    to_arrow_table,
    to_parquet_bytes,
    write_file,
)

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us")
_REPORT_FIELDS = [REPORT_ARROW_SCHEMA.field(name) for name in REPORT_COLUMNS]
_AGE_BAND_TYPE = pa.struct([("band", _TEXT), ("cases", _ID), ("deaths", _ID)])
_ORIGIN_TYPE = pa.struct(
    [("channel", _TEXT), ("sent_ts", _MOMENT), ("provisional", pa.bool_())]
)

REPORT_FILE_SCHEMA = pa.schema([("report_id", _ID), *_REPORT_FIELDS[1:]])

SCHEMAS = {
    "case_reports": REPORT_ARROW_SCHEMA,
    "case_revisions": REVISION_ARROW_SCHEMA.append(pa.field("reason", _TEXT)),
    "case_snapshots": [
        ("report_id", _ID),
        ("snapshot_date", pa.date32()),
        *_REPORT_FIELDS,
    ],
    "legacy_reports": [
        ("report_id", _ID),
        ("date_rep", pa.date32()),
        ("year", pa.int16()),
        ("month", pa.int16()),
        (COUNTRY, _TEXT),
        ("cases", pa.int16()),
        ("deaths", pa.int16()),
    ],
    "detailed_reports": [
        *REPORT_FILE_SCHEMA,
        ("positivity", pa.decimal128(5, 4)),
        ("tests_per_1000", pa.float64()),
        ("age_bands", pa.list_(_AGE_BAND_TYPE)),
        ("tags", pa.list_(_TEXT)),
        ("origin", _ORIGIN_TYPE),
        ("form_code", pa.binary()),
    ],
    "remote_files": [
        ("file_id", _ID),
        ("url", _TEXT),
        ("listed_ts", _MOMENT),
        ("http_status", pa.int32()),
        ("body", pa.binary()),
    ],
    "stored_objects": [
        ("object_key", _TEXT),
        ("modified_ts", _MOMENT),
        ("body", pa.binary()),
    ],
    "reporting_areas": [
        ("area_id", _ID),
        ("parent_area_id", _ID),
        ("area_name", _TEXT),
        (COUNTRY, _TEXT),
        ("population", _ID),
    ],
    "area_borders": [("area_id", _ID), ("neighbor_area_id", _ID)],
    "territories": [(COUNTRY, _TEXT), ("country_name", _TEXT), ("continent", _TEXT)],
}

_AREA_IDS = [-(2**63), -7, 0, *range(1, 14), 2**63 - 1]
_COMMON_COUNTRY_CODES = ["GBR"] * 6 + ["NLD"] * 4 + ["QAA", "QAB"] * 2
_COUNTRY_CODES = [
    *_COMMON_COUNTRY_CODES,
    "QZZ",
    "gbr",
    " NLD ",
    "ＧＢＲ",
    "ıqa",
    "",
    None,
]
_EDGE_CASE_DATES = [
    date(1500, 2, 28),
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2400, 2, 29),
    None,
]
_NOTES = [None, None, "", " ", 'a "b"\\\n\r\tc', "é 😀\0", "long " * 5000]


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. `case_reports` is a directory."""
    for name, fields in SCHEMAS.items():
        table = to_arrow_table(tables.get(name, []), pa.schema(fields))
        path = data_dir / f"{name}.parquet"
        if name == "case_reports":
            write_file(path / "a.parquet", table.slice(0, 1000))
            write_file(path / "b.parquet", table.slice(1000))
        else:
            write_file(path, table)
    return str(data_dir)


def rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for every table, keyed by table name."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    bodies = generate_report_files(rng)
    tables = {
        "case_reports": _add_duplicates(rng, reports) + [reports[0]] * 700,
        "case_revisions": _add_duplicates(rng, _generate_revisions(rng, reports)),
        "case_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "legacy_reports": [_generate_legacy_report(rng) for _ in range(300)],
        "detailed_reports": _add_duplicates(
            rng, [_generate_detailed_report(rng, n) for n in range(120)]
        ),
        "remote_files": _generate_remote_files(bodies),
        "stored_objects": _generate_stored_objects(rng, bodies),
        "reporting_areas": [
            _generate_area(rng, area_id) for area_id in [*_AREA_IDS, 50, 51]
        ],
        "area_borders": [
            {
                "area_id": rng.choice([*_AREA_IDS, 99]),
                "neighbor_area_id": rng.choice([*_AREA_IDS, 99, None]),
            }
            for _ in range(30)
        ],
        "territories": [
            {COUNTRY: code, "continent": continent}
            for code, continent in zip(
                ["GBR", "NLD", "QAA", "", "QAB", "IQA"], ["Europe"] * 4 + [None, "Asia"]
            )
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def generate_report_files(rng: random.Random) -> dict[str, bytes]:
    """Generate a small Parquet file for each raw input variant, plus some corrupt files."""

    def make_base_table() -> pa.Table:
        records = (
            _generate_report_values(rng)
            | {"report_id": n, "cases": rng.randint(-2, 90)}
            for n in range(40)
        )
        return to_arrow_table(records, REPORT_FILE_SCHEMA)

    def make_table_with(**columns: pa.Array) -> pa.Table:
        table = make_base_table()
        return pa.table(dict(zip(table.column_names, table.columns)) | columns)

    months = [rng.choice([None, 0, 3, 4, 13]) for _ in range(40)]
    tables = {
        "usual": make_base_table(),
        "rowless": make_base_table().slice(0, 0),
        "narrow": make_table_with(
            cases=pa.array(range(40), pa.int16()), year=pa.array([2020] * 40, "u2")
        ),
        "integer month": make_table_with(month=pa.array(months, pa.int8())),
        "untyped": make_table_with(month=pa.nulls(40), deaths=pa.nulls(40)),
        "dictionary": make_table_with(
            month=pa.array(["3", ""] * 20).dictionary_encode()
        ),
        "no continent": make_base_table().drop_columns(CONTINENT),
        "no deaths": make_base_table().drop_columns("deaths"),
        "other case": make_base_table().rename_columns({CONTINENT: "Continent_Exp"}),
        "reversed": make_table_with(channel=pa.array(["fax"] * 40)).select(
            range(8, -1, -1)
        ),
        "numbered channel": make_table_with(channel=pa.array(range(40))),
        "text date": make_table_with(date_rep=pa.array(["1 March"] * 40)),
        "own id": make_table_with(
            file_id=pa.array(range(40)), name=pa.array(["x"] * 40)
        ),
        "float cases": make_table_with(cases=pa.array([5.0, None] * 20)),
        "foreign": pa.table({"x": [1.5]}),
    }
    bodies = {
        name: to_parquet_bytes(table, row_group_size=3)
        for name, table in tables.items()
    }
    # Deliberately corrupt files: truncated, empty, and bad data between an intact header and footer.
    valid_body = bodies["usual"]
    corrupt_bodies = {
        "cut": valid_body[:-9],
        "empty": b"",
        "garbled": valid_body[:4] + b"\xff" * 90 + valid_body[94:],
    }
    return bodies | corrupt_bodies


def _add_duplicates(rng: random.Random, table: list[dict]) -> list[dict]:
    return table + rng.choices(table, k=len(table) // 10)


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _generate_report_values(rng: random.Random) -> dict:
    report_date = date(2020, 5, 20) + timedelta(rng.randrange(290))
    return {
        "area_id": _maybe_edge_case(rng, rng.choice(_AREA_IDS + [1] * 6), None, 99),
        "date_rep": (
            report_date if rng.random() < 0.97 else rng.choice(_EDGE_CASE_DATES)
        ),
        "year": _maybe_edge_case(rng, report_date.year, None, 0, 20, -1, 2**40),
        "month": _maybe_edge_case(
            rng, str(report_date.month), None, "", " ", "0", "03", "3", "Mar"
        ),
        COUNTRY: rng.choice(_COUNTRY_CODES),
        CONTINENT: _maybe_edge_case(
            rng, "Europe", "Asia", "Other", "europe", "Europe ", "", None
        ),
        "cases": _maybe_edge_case(rng, rng.randrange(12), None, 0, -30, 50, 400),
        "deaths": _maybe_edge_case(rng, rng.randrange(3), None, -2),
    }


def _generate_reports(rng: random.Random) -> list[dict]:
    reports = []
    for index in range(2000):
        values = _generate_report_values(rng)
        midnight = datetime.combine(values["date_rep"] or date(2021, 1, 1), time())
        delay = timedelta(
            days=_maybe_edge_case(rng, 1, -3, 0, 7, 8, 14, 90),
            microseconds=-rng.randrange(2),
        )
        note = _maybe_edge_case(rng, None, *_NOTES)
        metadata = {
            "report_id": 2**60 + index,
            "load_ts": midnight + delay,
            "note": note,
        }
        reports.append(values | metadata)
    return reports


def _generate_revisions(rng: random.Random, reports: list[dict]) -> list[dict]:
    revisions = []
    for revision_id in range(600):
        report = reports[0] if revision_id % 3 == 0 else rng.choice(reports[:200])
        delay = timedelta(
            hours=rng.choice([-1, 0, 5, 168, 4000]), microseconds=rng.randrange(2)
        )
        metadata = {
            "revision_id": revision_id,
            "report_id": _maybe_edge_case(rng, report["report_id"], 1, 2, 3),
            "change_type": _maybe_edge_case(
                rng, rng.choice(["upsert", "upsert", "delete"]), "DELETE", ""
            ),
            "revised_ts": report["load_ts"] + delay,
        }
        revisions.append(_generate_report_values(rng) | metadata)
    return revisions


def _generate_snapshots(rng: random.Random) -> list[dict]:
    snapshots = []
    for report_id in range(60):
        values = _generate_report_values(rng)
        variants = [values] * 5 + [values | {"cases": None}, values | {"month": ""}, {}]
        for day in (24, 25, 26, 28, 29):
            if rng.random() < 0.8:
                metadata = {"report_id": report_id, "snapshot_date": date(2021, 3, day)}
                snapshots.append(rng.choice(variants) | metadata)
    return snapshots


def _generate_legacy_report(rng: random.Random) -> dict:
    return _generate_report_values(rng) | {
        "report_id": rng.randrange(200),
        "year": rng.choice([2020, 2020, 0, None]),
        "month": rng.choice([None, 0, 3, 13, -1]),
        "cases": rng.choice([None, -5, 32767]),
    }


def _generate_detailed_report(rng: random.Random, report_id: int) -> dict:
    def generate_age_band() -> dict | None:
        name = rng.choice(["0-14", "65+", "65+ ", "", None])
        cases = rng.choice([None, -9, 4, 7])
        counts = {"band": name, "cases": cases, "deaths": rng.choice([None, 1])}
        return _maybe_edge_case(rng, counts, None, {})

    return _generate_report_values(rng) | {
        "report_id": report_id,
        "positivity": rng.choice([None, Decimal("0.1200")]),
        "tests_per_1000": rng.choice([None, 0.1]),
        "age_bands": _maybe_edge_case(
            rng, [generate_age_band() for _ in range(3)], None, []
        ),
        "tags": rng.choice([None, [], [None], ["b", "a"]]),
        "origin": rng.choice(
            [None, {}, {"channel": "fax", "sent_ts": datetime(2020, 3, 8, 2)}]
        ),
        "form_code": rng.choice([None, b"", b"\x00\xff"]),
    }


def _generate_area(rng: random.Random, area_id: int) -> dict:
    return {
        "area_id": area_id,
        "parent_area_id": _maybe_edge_case(
            rng, rng.choice(_AREA_IDS), None, area_id, 99
        ),
        COUNTRY: rng.choice(["GBR", "GBR", "NLD", "QAA", "", None]),
        "population": _maybe_edge_case(
            rng, rng.choice([1000, 4000, 10_000]), None, 0, -5, 2**55
        ),
    }


def _generate_remote_files(bodies: dict[str, bytes]) -> list[dict]:
    responses = [(200, body) for body in bodies.values()] + [
        (204, None),
        (200, b"<html>"),
    ]
    responses += [
        (status, bodies["usual"]) for status in (None, 0, 200, 399, 400, 599, 600)
    ]
    entry = {
        "url": "https://feed.invalid/cases.parquet",
        "listed_ts": datetime(2021, 1, 1),
    }
    return [
        entry | {"file_id": index - 3, "http_status": status, "body": body}
        for index, (status, body) in enumerate(responses)
    ]


def _generate_stored_objects(
    rng: random.Random, bodies: dict[str, bytes]
) -> list[dict]:
    matching_names = ["a%20b+c", "a:b", "[x]*?{y}", "é😀", "line\nbreak", "k=v"]
    non_matching_keys = [
        *(
            "data/sub/a.parquet",
            "data/k=v/a.parquet",
            "data_old/a.parquet",
            "data/.parquet",
        ),
        *("data/_a.parquet", "data/.a.parquet", "data/a.PARQUET", "data/a.parquet.tmp"),
        *("data/a.parquet\n", "data/a.gz", "data//b.parquet", "/data/c.parquet"),
        "x/../data/d.parquet",
        # On a filesystem, each of these has a file/directory name conflict with another key.
        *("data", "data/sub", "data/usual.parquet/a.parquet"),
    ]
    objects = {f"data/{name}.parquet": body for name, body in bodies.items()}
    objects |= {
        f"data/{name}.parquet": bodies["integer month"] for name in matching_names
    }
    objects |= dict.fromkeys(non_matching_keys, bodies["usual"])
    # Give the latest modification time to the objects that a preview must skip.
    latest_keys = {
        *non_matching_keys,
        *(f"data/{name}.parquet" for name in ("rowless", "cut", "empty", "garbled")),
    }
    modified_days = dict.fromkeys(latest_keys, 9) | {"data/float cases.parquet": 8}
    return [
        {
            "object_key": key,
            "modified_ts": datetime(
                2021, 3, modified_days.get(key) or rng.randint(1, 2)
            ),
            "body": body,
        }
        for key, body in objects.items()
    ]
