"""Small test tables covering edge cases: nulls, duplicates, hot keys, ties, cycles and boundary timestamps.

All values, including names and contact details, are synthetic.
"""

import random
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
DATE = pa.date32()

NULL_SENTINELS = [None, "", "nan", "None"]
# The last two sort differently as UTF-8 bytes than as UTF-16 code units.
EDGE_CASE_STRINGS = [
    *NULL_SENTINELS,
    " ",
    "NaN",
    "none",
    " NULL ",
    "N/A",
    "nan\n",
    " ",
    "é",
    "é",
    "～",
    "😀",
]
STAGES = [
    "Applied",
    "Screen",
    "Test",
    "Interview",
    "Offered",
    "On Hold",
    "Hired",
    "Rejected",
    "Withdrawn",
]

# Includes a nonexistent and an ambiguous local time at Los Angeles DST transitions, and a pre-epoch time.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 7, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 1),
    datetime(2024, 1, 27),
    datetime(2024, 2, 1),
]
GAPS = [
    timedelta(),
    timedelta(microseconds=1),
    timedelta(hours=7),
    timedelta(days=2, seconds=0.25),
    timedelta(days=5),
    timedelta(days=5, seconds=0.5),
    timedelta(days=14),
    timedelta(days=14, microseconds=1),
]
# Deliberately malformed or unusual timestamp strings.
EDGE_CASE_TIMESTAMP_STRINGS = [
    *NULL_SENTINELS,
    "2023-02-30",
    "0000-01-01",
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00:60",
    "2023-01-05 10:00",
    "2023-01-05T10:00:00Z",
    "2023-01-05 10:00:00.1234567",
    "２０２３-01-05",
    "2023-03-12T02:30:00.5",
    "1582-10-10",
    "2024-02-29",
]
LOAD_DATES = [
    date(2023, 3, 12),
    date(2023, 6, 1),
    date(2023, 9, 4),
    date(2024, 1, 30),
    date(2024, 1, 31),
]


class RowFactory(random.Random):
    """Generates random test rows, with one method per table."""

    def mostly(
        self, value: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def maybe(self, value: object) -> object:
        return self.mostly(value, [None], 0.05)

    def text(self, *values: str) -> str | None:
        return self.mostly(self.choice(values), EDGE_CASE_STRINGS)

    def time(self) -> datetime:
        return self.mostly(
            datetime(2023, 1, 1) + timedelta(minutes=self.randrange(570_000)),
            EDGE_CASE_TIMESTAMPS,
            0.3,
        )

    def day(self) -> date:
        return self.time().date()

    def time_text(self) -> str | None:
        time = self.time()
        return self.mostly(
            self.choice([str(time), time.isoformat(), str(time.date())]),
            EDGE_CASE_TIMESTAMP_STRINGS,
            0.25,
        )

    def history(
        self, candidate_id: int | None, opening_id: int | None, stages: list[str]
    ) -> Iterator[tuple]:
        time = self.time()
        for stage, next_stage in zip(stages, [*stages[1:], None], strict=True):
            next_time = time + self.choice(GAPS if len(stages) < 20 else GAPS[:3])
            yield (
                self.maybe(self.randrange(900)),
                candidate_id,
                opening_id,
                self.mostly(stage, [*EDGE_CASE_STRINGS, "hired", "Hired "], 0.08),
                self.maybe(time),
                self.mostly(next_stage, [*NULL_SENTINELS, "Hired", stage]),
                self.mostly(
                    next_stage and next_time,
                    [None, time, time - GAPS[2], next_time + GAPS[2]],
                    0.2,
                ),
                self.text("ok", 'two\nlines, "quoted"'),
                self.maybe(
                    time
                    + self.choice(
                        [*GAPS, timedelta(hours=1), timedelta(days=300), -GAPS[2]]
                    )
                ),
            )
            time = next_time

    def applyfor(self) -> Iterator[tuple]:
        happy_path = ["Applied", "Screen", "Interview", "Offered", "Hired"]
        for _ in range(260):
            stages = self.choice(
                [
                    happy_path[: self.randint(1, 5)],
                    self.choices(STAGES, k=self.randint(1, 6)),
                ]
            )
            opening_id = self.mostly(self.randrange(30), [1, 1, 1, 1, None], 0.35)
            yield from self.history(self.maybe(self.randrange(90)), opening_id, stages)
        for opening_id in range(40):
            yield from self.history(2, opening_id, ["Applied"])
        yield from self.history(3, 1, self.choices(STAGES, k=300))
        yield from self.history(None, None, self.choices(STAGES, k=120))
        yield from [
            (
                7,
                4,
                1,
                "Offered",
                EDGE_CASE_TIMESTAMPS[0],
                "Hired",
                EDGE_CASE_TIMESTAMPS[0],
                None,
                EDGE_CASE_TIMESTAMPS[0],
            )
        ] * 300

    def candidates(self) -> Iterator[tuple]:
        for i in range(150):
            email = self.choice(
                [f"p{i // 2}@mail.test", f" P{i // 2}@Mail.test ", "desk@agency.test"]
            )
            phone = self.choice(["+999{:07d}", "(999) {:07d}"]).format((i + 1) // 2)
            yield (
                self.maybe(self.mostly(i, [5, 6])),
                self.text("Zentov Berix", "Rệwyn Shutov", "shutov rewyn"),
                self.text("new", "hired", " Active", "rejected"),
                self.maybe(self.time()),
                self.text("Referral", " referral ", "Job board", "ÉCOLE"),
                self.text("user1", "user2", "User2"),
                self.text("skills"),
                self.time_text(),
                self.mostly(email, [*NULL_SENTINELS, "n/a"]),
                self.mostly(phone, [*NULL_SENTINELS, "0", "123456"]),
                self.mostly(float(i % 12), [None, float("nan"), float("inf"), -1.0]),
            )

    def candidate_imports(self) -> Iterator[tuple]:
        return ((*row[:2], *row[8:10]) for row in self.candidates())

    def job_description(self) -> Iterator[tuple]:
        for opening_id in [*range(28), 1, 1, 2, None]:
            yield (
                opening_id,
                self.text("Clerk", "Café Host"),
                10 if opening_id == 1 else self.choice([10, 7, -1, 3, None]),
                self.choice([None, -1, 0, 1, 1, 2, 9]),
                self.maybe(self.day()),
                self.mostly(self.day(), [None, date(9999, 12, 31)], 0.4),
                self.maybe(self.randrange(14)),
                self.maybe(self.random() < 0.5),
                self.maybe(Decimal(self.randrange(10**6)) / 100),
                self.choice([None, [], ["sql", None, "nan"], ['say "é"']]),
                self.maybe(
                    {
                        "low": 10,
                        "high": self.choice([None, 20]),
                        "period": self.choice(["", "month"]),
                    }
                ),
                self.text("long " * 9000),
                self.maybe(self.time().replace(tzinfo=UTC)),
            )

    def code(self) -> str | None:
        return self.mostly(f"E{self.randrange(70)}", [*NULL_SENTINELS, "e1", "E1 "])

    def person_in_charge(self) -> Iterator[tuple]:
        for _ in range(90):
            yield self.code(), self.mostly(self.randrange(34), [1, 1, 1, None], 0.45)

    def employee(self) -> Iterator[tuple]:
        chain = [(f"E{i}", f"E{i - 1}") for i in range(20)]
        cycles = [
            ("E20", "E21"),
            ("E21", "E22"),
            ("E22", "E20"),
            ("E23", "E22"),
            ("E24", "E24"),
        ]
        cycle_with_exit = [
            ("E25", "E26"),
            ("E26", "E25"),
            ("E26", "E24"),
            ("E27", "E24"),
            ("E27", "E0"),
        ]
        random_edges = [
            (self.mostly(f"E{self.randrange(28, 60)}", NULL_SENTINELS), self.code())
            for _ in range(45)
        ]
        for code, manager_code in [*chain, *cycles, *cycle_with_exit, *random_edges]:
            quit_date = self.mostly(None, [self.day()], 0.5)
            name = self.text("Narix Dravek")
            username = self.text("user1", "user2")
            yield code, name, self.maybe(self.randrange(14)), self.maybe(
                self.day()
            ), quit_date, username, manager_code

    def department(self) -> Iterator[tuple]:
        edges = [
            (0, None),
            (1, 0),
            (2, 1),
            (3, 2),
            (4, 3),
            (4, 1),
            (5, 6),
            (6, 7),
            (7, 5),
            (8, 7),
            (9, 9),
            (10, 99),
        ]
        for department_id, parent_id in [*edges, (11, 4), (11, 8), (None, 0)]:
            yield department_id, self.text("Sales", "Data", "nan"), parent_id

    def query_log(self) -> Iterator[tuple]:
        statements = [
            "SELECT 1",
            "select\t22\r\n",
            "SELECT É FROM t1 WHERE a IN (1, 2,3,  4) AND b = 'it''s\n5'",
            "SELECT 'open 12, ?,?",
            "SELECT a FROM t WHERE b IN (" + ", ".join(map(str, range(6000))) + ")",
        ]
        time = datetime(2023, 3, 11, 22)
        for i in range(200):
            time += timedelta(seconds=self.choice([0, 1, 900, 1800, 1800.000001, 3600]))
            query_time = self.mostly(str(time), EDGE_CASE_TIMESTAMP_STRINGS)
            yield self.maybe(i // 2), self.mostly(1, [2, 3, None], 0.3), self.text(
                *statements
            ), query_time

    def copies(
        self, keys: range, make_attributes: Callable[[], tuple]
    ) -> Iterator[tuple]:
        for key in keys:
            variants = [make_attributes()] * 4 + [make_attributes()]
            for load_date in LOAD_DATES:
                for _ in range(self.choice([0, 1, 1, 1, 1, 2])):
                    yield self.maybe(key), *self.choice(variants), load_date

    def ods_candidates(self) -> Iterator[tuple]:
        def make_attributes() -> tuple:
            texts = [self.text("a", "b") for _ in range(5)]
            return *texts[:2], self.time_text(), *texts[2:], self.time_text()

        return self.copies(range(110, 170), make_attributes)

    def ods_job_description(self) -> Iterator[tuple]:
        def make_attributes() -> tuple:
            dates = "2023-01-01", self.mostly("2023-12-31", NULL_SENTINELS)
            return (
                self.text("Clerk"),
                self.choice([10, 7, -1, 3, None]),
                self.maybe(2),
                *dates,
            )

        return self.copies(range(26), make_attributes)

    def bucket_objects(self) -> Iterator[tuple]:
        prefixes = [
            "data/staging/hrms/{0}/",
            "data/dwh/{0}/",
            "data/dwh/{0}/old/",
            "data/dwh/",
            "backup/{0}/",
        ]
        dates = [
            "_20240131",
            "_20240130",
            "_20230229",
            "_00000101",
            "_2024013",
            "_２０２４０１３１",
            "",
        ]
        suffixes = [
            ".avro.tmp",
            ".AVRO",
            ".avro\n",
            ".avro.avro",
            "/load_date=2024-01-31/part-0.avro",
        ]
        objects = {
            (
                self.choice(["one.test", "two.test"]),
                (self.choice([*prefixes, *prefixes[:2]]) + "{0}").format(
                    self.choice(["a", "query_log", "B\nb", ""])
                )
                + self.choice([*dates, *dates[:2] * 2])
                + self.mostly(".avro", suffixes),
            )
            for _ in range(220)
        }
        for bucket, name in sorted(objects):
            yield bucket, name, self.choice([0, 10, 2000]), datetime(
                2024, 1, 31, tzinfo=UTC
            )


def _build_schema(columns: str, **types: pa.DataType) -> pa.Schema:
    """Build a schema with int64 ``*_id`` columns and string for the rest, unless overridden in ``types``."""
    return pa.schema(
        [
            (name, types.get(name, LONG if name.endswith("_id") else TEXT))
            for name in columns.split()
        ]
    )


CANDIDATE_COLUMNS = "candidate_id candidate_name status last_time_stage source assign_username reason apply_date"
JOB_COLUMNS = "opening_id position_name status num_positions start_date end_date"
SCHEMAS = {
    "applyfor": _build_schema(
        "apply_id candidate_id opening_id stage_in_name stage_in_time next_stage_name next_stage_time "
        "note recorded_at",
        stage_in_time=TIME,
        next_stage_time=TIME,
        recorded_at=TIME,
    ),
    "candidates": _build_schema(
        f"{CANDIDATE_COLUMNS} email phone years_experience",
        last_time_stage=TIME,
        years_experience=pa.float64(),
    ),
    "candidate_imports": _build_schema("candidate_id candidate_name email phone"),
    "job_description": _build_schema(
        f"{JOB_COLUMNS} department_id is_remote budget skills salary description created_at",
        status=pa.int32(),
        num_positions=LONG,
        start_date=DATE,
        end_date=DATE,
        is_remote=pa.bool_(),
        budget=pa.decimal128(12, 2),
        skills=pa.list_(TEXT),
        salary=pa.struct([("low", LONG), ("high", LONG), ("period", TEXT)]),
        created_at=pa.timestamp("us", "UTC"),
    ),
    "person_in_charge": _build_schema("employee_code opening_id"),
    "employee": _build_schema(
        "employee_code employee_name department_id onboard_date quit_date username manager_code",
        onboard_date=DATE,
        quit_date=DATE,
    ),
    "department": _build_schema("department_id department_name parent_department_id"),
    "query_log": _build_schema("query_id user_id query_text query_time"),
    "ods_candidates": _build_schema(f"{CANDIDATE_COLUMNS} load_date", load_date=DATE),
    "ods_job_description": _build_schema(
        f"{JOB_COLUMNS} load_date", status=LONG, num_positions=LONG, load_date=DATE
    ),
    "bucket_objects": _build_schema(
        "bucket_name object_name size_bytes updated_at",
        size_bytes=LONG,
        updated_at=pa.timestamp("us", "UTC"),
    ),
}


def write(folder: Path, seed: int = 0, with_rows: bool = True) -> str:
    """Write all tables to ``folder`` as Parquet, adding duplicate rows to all except ``bucket_objects``."""
    factory = RowFactory(seed)
    for table, schema in SCHEMAS.items():
        rows = list(getattr(factory, table)()) if with_rows else []
        if table != "bucket_objects":
            rows += factory.sample(rows, len(rows) // 10)
        factory.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)
