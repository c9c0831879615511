"""Generate small platform tables from a few edge-case values, so nulls, ties, duplicates and boundary values often coincide.

All data here, including the email addresses and corrupt messages, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from landfall.queries.inputs import SCHEMAS
from tests.avro_codec import encode

TEXTS = [None, "", " ", "a", "A", "a ", "null", 'q"\\', "é/=%", "line\nbreak", "😀"]
EMAILS = [
    None,
    "",
    "ann@x.example",
    "Ann@x.example",
    " ann@x.example",
    *(f"u{n}@x.example" for n in range(14)),
]
GROUPS = [None, "", "All", "all", 'R&D "é"', *(f"team {n}" for n in range(8))]
PERMISSIONS = [None, "", "read", "READ", "read ", "écrire"]
PLACES = [
    {"depot": "é", "dock": 1},
    {"dock": 2**31},
    {"dock": "x", "depot": 3},
    {},
    [],
    "here",
    None,
]
BOUNDARY_TIMESTAMPS = [datetime(2025, 3, day) for day in (1, 8, 15, 22, 28, 29)]
TIME_OFFSETS = [
    *(timedelta(microseconds=n) for n in (0, 0, 1, -1)),
    *(timedelta(minutes=n) for n in (30, -30, 60, -60, -180, -2880)),
]

TIMESTAMP_MICROS_TYPE = {"type": "long", "logicalType": "local-timestamp-micros"}
SCAN_SCHEMA = (
    "scan_id BIGINT, tracking_no STRING, scan_type STRING, scanned_at TIMESTAMP_NTZ, weight_g BIGINT, "
    "place STRUCT<depot: STRING, dock: INT>, flags ARRAY<STRING>, note STRING"
)


def record(**fields) -> dict:
    """Build an Avro record schema. Specify each field as a type or a (type, default) tuple."""
    avro_fields = [
        {
            "name": name,
            **(
                dict(zip(("type", "default"), spec))
                if isinstance(spec, tuple)
                else {"type": spec}
            ),
        }
        for name, spec in fields.items()
    ]
    return {
        "type": "record",
        "name": "Record_" + "_".join(fields),
        "fields": avro_fields,
    }


WEIGHING_SCHEMA = record(
    weighing_id="long",
    tracking_no="string",
    weighed_at=TIMESTAMP_MICROS_TYPE,
    grams="int",
    length_cm=["null", "double"],
    settled="boolean",
)
_READING_BASE_FIELDS = {
    "reading_id": "long",
    "tracking_no": "string",
    "measured_at": TIMESTAMP_MICROS_TYPE,
}
READING_SCHEMAS = {
    "00000065": record(**_READING_BASE_FIELDS, temp_c="float", shocks="int"),
    "0000012d": record(
        **_READING_BASE_FIELDS,
        temp_c="double",
        battery_pct=(["null", "int"], None),
        probe=("string", "builtin"),
        alarms=({"type": "array", "items": "string"}, []),
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int, size: int = 120) -> str:
    for table_name, rows in _RowGenerator(seed, size).tables().items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given platform table."""
    columns_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    columns_ddl = columns_ddl.replace("array<struct<", "struct(").replace(">>", ")[]")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE t ({columns_ddl})")
        schema = connection.sql("FROM t").to_arrow_table().schema
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class _RowGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def one(self, *options):
        return self.choice(options)

    def some(self, make_item, max_length: int = 5) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [make_item() for _ in range(self.randint(0, max_length))]
        )

    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def maybe_moment(self) -> datetime | None:
        return None if self.random() < 0.15 else self.moment()

    def money(self) -> Decimal | None:
        return self.one(
            None,
            Decimal("0.00"),
            Decimal("-0.01"),
            Decimal("12.50"),
            Decimal("9999999999.99"),
        )

    def parcel(self) -> str:
        return self.one(
            "",
            "hot",
            "hot",
            "hot",
            "Hot",
            f"p{self.randrange(12)}",
            f"p{self.randrange(12)}",
        )

    def tables(self) -> dict[str, list[tuple]]:
        size, choice = self.size, self.choice
        records = [self.message(offset) for offset in range(3 * size)]
        return {
            "topic_records": records + self.sample(records, size // 4),
            "schema_versions": [
                ("0000000b", "parcel-scans-value", 1, "DDL", SCAN_SCHEMA),
                (
                    "0000002a",
                    "dock-weights-value",
                    1,
                    "AVRO",
                    json.dumps(WEIGHING_SCHEMA),
                ),
                *(
                    (
                        schema_id,
                        "parcel-sensors-value",
                        version_no,
                        "AVRO",
                        json.dumps(READING_SCHEMAS[schema_id]),
                    )
                    for version_no, schema_id in enumerate(READING_SCHEMAS, 1)
                ),
            ],
            "shipment_revisions": [self.revision(i - 3) for i in range(size)],
            "account_snapshots": [
                row
                for account_id in range(size // 8)
                for row in self.account(account_id)
            ],
            "wanted_users": [
                (choice(EMAILS), self.some(lambda: choice(GROUPS)))
                for _ in range(size // 4)
            ],
            "group_permissions": [
                (choice(GROUPS), self.some(lambda: choice(PERMISSIONS)))
                for _ in range(size // 6)
            ],
            "directory_users": [
                (
                    f"u{i}",
                    choice(EMAILS[1:]),
                    self.some(lambda: choice(EMAILS), 1),
                    self.one(None, True, False),
                )
                for i in range(size // 8)
            ],
            "directory_groups": [
                (f"g{i}", choice(GROUPS[1:]), self.members()) for i in range(size // 8)
            ],
            "object_grants": [
                (choice(TEXTS), self.some(self.grant), self.maybe_moment())
                for _ in range(size // 3)
            ],
            "job_specs": [self.job(job_id) for job_id in range(size // 4)],
            "load_runs": [self.run(run_id) for run_id in range(2 * size)],
            "bronze_files": [self.file(i) for i in range(4 * size)],
        }

    def message(self, index: int) -> tuple:
        topic = self.one(
            *["parcel-scans"] * 3, "dock-weights", "parcel-sensors", "gateway-logs"
        )
        value = (
            self.scan()
            if topic in ("parcel-scans", "gateway-logs")
            else self.avro(topic)
        )
        if self.random() < 0.2:
            truncated = value[: self.randrange(len(value))]
            value = self.one(
                None, b"", b"\xff\xe2\x82 junk", truncated, value + b" x", b"[{}]"
            )
        offset = index + self.one(0, 0, 0, 2**18 - 200, 2**24 - 200, 2**40)
        return (
            offset,
            topic,
            index % 2,
            self.one(None, b"", b"gw", b"gw", b"\xff"),
            value,
            self.moment(),
            0,
        )

    def scan(self) -> bytes:
        fields = {
            "scan_id": self.one(1, 2, -(2**63), 2**63 - 1, None, "3", 4.0),
            "tracking_no": self.one(self.parcel(), self.parcel(), None, 7),
            "scan_type": self.one("sort", "Sort", "", None, True),
            "Scan_Type": "ignored",
            "scanned_at": self.one(
                *[self.moment().isoformat()] * 6,
                "2025-03-01",
                "2025-02-30T00:00:00",
                5,
                None,
            ),
            "weight_g": self.one(10, -5, None, 12.5, "heavy"),
            "place": self.choice(PLACES),
            "flags": self.one([], ["a", None], [1], "a", None),
            "note": self.choice(TEXTS),
            "firmware": self.one(5, "4.2", {"a": [1]}),
        }
        payload = (
            {}
            if self.random() < 0.1
            else {name: value for name, value in fields.items() if self.random() < 0.85}
        )
        return json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.one(None, 1)
        ).encode()

    def avro(self, topic: str) -> bytes:
        values = {
            **dict.fromkeys(["weighing_id", "reading_id"], self.one(0, -1, 2**63 - 1)),
            **dict.fromkeys(["weighed_at", "measured_at"], self.moment()),
            **dict.fromkeys(["grams", "shocks"], self.one(0, -(2**31), 64)),
            "tracking_no": self.parcel(),
            "length_cm": self.one(None, 0.1),
            "settled": self.random() < 0.5,
            "temp_c": self.one(-0.1, 21.5),
            "battery_pct": self.one(None, 50),
            "probe": self.choice(TEXTS[1:]),
            "alarms": self.sample(TEXTS[1:], self.randrange(3)),
        }
        if topic == "dock-weights":
            return encode(WEIGHING_SCHEMA, values)
        schema_id = self.choice(list(READING_SCHEMAS))
        header = self.one(*[f"00{schema_id}"] * 8, f"01{schema_id}", "000000002a")
        return bytes.fromhex(header) + encode(READING_SCHEMAS[schema_id], values)

    def revision(self, revision_id: int) -> tuple:
        committed_at = self.moment()
        cursor = self.one(
            *[committed_at + self.choice(TIME_OFFSETS)] * 6,
            None,
            datetime(2021, 1, 1),
            datetime(1970, 1, 1),
        )
        ship_date = self.one(None, *(date(2025, 3, day) for day in (9, 10, 16, 17)))
        status, region, service, remarks = (self.choice(TEXTS) for _ in range(4))
        shipment_fields = (
            revision_id,
            self.parcel(),
            self.one(None, 0, 0, 1, 2, 3, 999),
            status,
            region,
            ship_date,
        )
        measures = (
            self.one(None, -1.0, 0.1),
            self.money(),
            self.one(None, True, False, False),
        )
        return *shipment_fields, *measures, service, remarks, cursor, committed_at

    def account(self, account_id: int):
        def generate_attributes() -> list:
            name, region, tier, notes = (self.choice(TEXTS) for _ in range(4))
            renewal_date = self.one(
                None, date(2025, 3, 1), date(2025, 4, 1), date(2025, 7, 1)
            )
            return [
                name,
                region,
                renewal_date,
                tier,
                self.money(),
                self.one(None, True, False),
                notes,
            ]

        state = generate_attributes()
        for day in (1, 2, 8, 15, 29):
            if self.random() < 0.4:
                changed_index = self.randrange(len(state))
                state[changed_index] = generate_attributes()[changed_index]
            if self.random() < 0.75:
                yield account_id, date(2025, 3, day), *state

    def members(self) -> list | None:
        def generate_member() -> dict | None:
            ids = [f"u{self.randrange(self.size // 8 + 2)}"] * 4 + [
                f"g{self.randrange(self.size // 8)}"
            ] * 3
            return self.one(None, *[{"member_id": self.one(None, *ids)}] * 9)

        shared_members = [{"member_id": f"u{i}"} for i in range(self.one(4, 5, 6))]
        return (
            shared_members + [generate_member() for _ in range(self.randrange(2))]
            if self.random() < 0.4
            else self.some(generate_member, 8)
        )

    def grant(self) -> dict | None:
        principals = {
            "user_name": self.one(None, self.choice(EMAILS)),
            "group_name": self.choice(GROUPS),
        }
        return (
            None
            if self.random() < 0.05
            else {**principals, "permission": self.choice(PERMISSIONS)}
        )

    def job(self, job_id: int) -> tuple:
        def generate_setting() -> str | None:
            return self.one(None, None, "", " ", "shared", f"own {job_id}")

        def generate_tag() -> dict | None:
            tag = {
                "tag_key": self.one(None, "", "owner"),
                "tag_value": self.one(None, "a", "A"),
            }
            return self.one(None, *[tag] * 5)

        job_type = self.one(
            None, "", "Stream", "stream", "incremental", "incremental", "snapshot"
        )
        source = (
            generate_setting(),
            generate_setting(),
            generate_setting(),
            generate_setting(),
            generate_setting(),
            self.maybe_moment(),
        )
        target = (
            generate_setting(),
            self.one(None, "", "append", "OVERWRITE", "ignore", "merge"),
            [],
            generate_setting(),
        )
        return (
            job_id,
            job_type,
            *source,
            *target,
            self.one(None, -1, 0, 3, 24, 24),
            self.one(None, 0, 1, 3),
            self.some(generate_tag),
        )

    def job_of(self, run_id: int) -> int:
        return (0, 0, 0, 1, 1, 2, 3, 4, 5, 999)[run_id % 10]

    def run(self, run_id: int) -> tuple:
        mode = self.one("append", "append", "append", "append", "overwrite")
        outcome = self.one(
            "succeeded", "succeeded", "succeeded", "failed", "running", "Succeeded"
        )
        row_count = self.one(None, -1, 0, 3, 9, 10, 10, 30, 31)
        return (
            run_id,
            self.job_of(run_id),
            mode,
            outcome,
            self.moment(),
            self.maybe_moment(),
            row_count,
            self.maybe_moment(),
        )

    def file(self, index: int) -> tuple:
        run_id = self.randrange(2 * self.size + 5)
        path = self.one("", "/", "/t/", "/t/a\n=1/") + f"f{index}"
        job_id = self.one(1, *[self.job_of(run_id)] * 9)
        size = self.one(0, 1, 2**25 - 1, 2**25 - 1, 2**25, 2**40)
        return path, job_id, self.one(None, *[run_id] * 9), size, self.moment()
