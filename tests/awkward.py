"""A small test dataset in which almost every row is an edge case.

All data is synthetic, including the malformed payloads and CSV lines. Values are sampled from
short lists of nulls, ties and timestamps on or near the boundaries that the plans use.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse.sources.tables import COUNTER_COLUMNS
from tests.building import add_file, april

SALES_SCHEMAS = {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_shipdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)

# The second timestamp falls in the daylight saving time gap in America/New_York.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2099, 12, 31),
]
BOUNDARY_TIMESTAMPS = [
    *(
        datetime(2025, month, day)
        for month, day in ((1, 1), (2, 28), (3, 1), (3, 15), (5, 1))
    ),
    *(
        april(1),
        april(19),
        april(20, 12),
        april(23, 12),
        april(26),
        april(26, 12),
        april(30),
        april(30, 12),
    ),
]
MONTHS = [
    None,
    date(2022, 3, 1),
    date(2022, 4, 1),
    date(2024, 12, 1),
    date(2025, 2, 1),
    date(2025, 3, 1),
]
IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1]
EVENT_TYPES = [None, "", "claim", "Claim", "claim ", "refund", "café", "café"]
OWNERS = [
    *(None, b"", b"\x00"),
    *map(
        bytes.fromhex,
        ["a1c07e55d2094bf38e6a0b17c4f9d201", "00b2f6e1947c4d0aa35d8c2e71b0f402"],
    ),
]
NAMES = ["a", "A", "b", "b_run", "c", "d", "tf_a", "tf_e", "x.a", "é `q`", ""]
SNAPSHOTS = ["a", "A", "b", "é `q`"]
COUNTER_NAMES = [*COUNTER_COLUMNS, "All_Count", "visits"]
DAGS = ["full_update_dag", "pubsub_dag", "pubsub_dag", "service_operations_dag"]
PAYLOADS = [
    *(
        b"{}",
        b" [1, 2] ",
        b"null",
        b'"a"',
        b'{"table_name": "a"}',
        b'{"table_name": 7}',
    ),
    *(
        b'{"table_name": "a", "table_name": "\\u00e9"}',
        b'{"x": {"table_name": "a"}}',
        b'{"TABLE_NAME": "a"}',
    ),
    *(b"", b"{} {}", b"{'a': 1}", b'{"table_name": ', b'"\xff"'),
]
CSV_FIELDS = [
    [
        "ocB+VdIJS/OOagsXxPnSAQ==",
        "ALL24ZR8TQqjXYwucbD0Ag==",
        "AAAAAAAAAAAAAAAAAAAAAA==",
        '"AA=="',
        "",
        "AA",
        "?",
    ],
    [
        "Ann",
        " padded ",
        '"Lee, Bo"',
        '"say ""hi"""',
        '""',
        '""""',
        "back\\slash",
        'st"ray',
        '"open',
    ],
    ["gold", "", "null", "gold", "a,b"],
    ["7", "-0", '"12"', "", "9" * 18, "007", "9" * 19, "+1", "٣"],
    [
        "2024-02-29",
        "0001-01-01",
        "",
        '"2025-04-30"',
        "1582-10-10",
        "2025-02-29",
        "2025-4-30",
    ],
]


def write_export(data_dir, tables):
    """Write each table as two Parquet files."""
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            add_file(data_dir, name, file_rows, SALES_SCHEMAS.get(name))
    return str(data_dir)


class EdgeCaseRowGenerator(random.Random):
    """Generates random rows for each table. The output is deterministic for a given seed."""

    def tables(self):
        return {
            "member_events": self.events(400),
            "legacy_events": [
                {**row, "source_system": self.choice(EVENT_TYPES)}
                for row in self.events(150)
            ],
            "counter_history": self.counter_history(),
            "counter_batches": self.counter_batches(),
            "check_rules": self.check_rules(),
            "manifest_nodes": self.manifest_nodes(),
            "dag_runs": self.dag_runs(),
            "task_runs": self.task_runs(),
            "refresh_messages": self.refresh_messages(),
            "catalog_entries": self.catalog_entries(),
            "owner_csv_lines": self.owner_csv_lines(),
            "query_log": self.query_log(),
            **self.sales(),
        }

    def rows(self, count, key=(), **columns):
        """Generate rows, deduplicated by ``key`` if given. Each column is a list to sample from or a callable."""
        generated_rows = [
            {
                name: source() if callable(source) else self.choice(source)
                for name, source in columns.items()
            }
            for _ in range(count)
        ]
        return (
            list(
                {
                    tuple(row[name] for name in key): row for row in generated_rows
                }.values()
            )
            if key
            else generated_rows
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def some(self, values, max_size=3):
        return (
            self.choices(values, k=self.randint(0, max_size))
            if self.random() < 0.85
            else None
        )

    def near(self, timestamp):
        return timestamp + self.choice([-1, 0, 0, 0, 1]) * MICROSECOND

    def border(self):
        return self.near(self.choice(BOUNDARY_TIMESTAMPS + EDGE_CASE_TIMESTAMPS))

    def border_or_null(self):
        return self.choice([None, self.border(), self.border()])

    def lately(self):
        return self.near(april(30, self.randint(3, 13), self.choice([0, 10, 10, 40])))

    def lately_or_null(self):
        return self.lately() if self.random() < 0.85 else None

    def events(self, count):
        event_months = [
            month and datetime(month.year, month.month, day)
            for month in MONTHS
            for day in (1, 28)
        ]
        random_events = self.rows(
            count,
            event_id=[*IDS, *range(100, 160)],
            client_id=[None, *IDS],
            member_id=[None, *IDS],
            data_owner_id=OWNERS,
            event_type=EVENT_TYPES,
            event_date=lambda: self.choice(
                [self.border_or_null(), self.near(datetime(2024, 1, 1))]
            ),
            event_month=event_months,
            amount_cents=[None, 0, -5, 9_999, 10_000, 10**15],
            detail=EVENT_TYPES,
            loaded_at=self.border,
            deleted_at=lambda: self.choice([None, self.border_or_null()]),
        )
        near_duplicates = self.rows(
            40,
            event_id=range(200, 225),
            client_id=[None, 1],
            member_id=[1, 2],
            loaded_at=BOUNDARY_TIMESTAMPS,
        )
        return self.with_copies(random_events + near_duplicates)

    def counter_rows(self, count, snapshots, timestamps):
        values = [0, 5, 9, 85, 90, 100, 100, 100, 110, 115, 300, 3000, 2**40]
        rows = self.rows(
            count,
            ["snapshot_name", "row_id", "updated_at"],
            snapshot_name=snapshots,
            row_id=range(-3, 9),
            updated_at=timestamps,
            label=["total", "month", "month", "Month"],
            event_month=[*MONTHS, date(2025, 2, 15)],
            all_count=values,
            **dict.fromkeys(COUNTER_COLUMNS[1:], [None, *values]),
        )
        constant_counters = {**dict.fromkeys(COUNTER_COLUMNS, 100), "member_id": None}
        return [
            {
                **row,
                **self.choice([{}, constant_counters]),
                "row_cohort": str(row["row_id"]),
            }
            for row in rows
        ]

    def counter_history(self):
        run_times = sorted(BOUNDARY_TIMESTAMPS)
        versions = []
        for row in self.counter_rows(
            260, SNAPSHOTS[:3], run_times[:-1]
        ) + self.counter_rows(20, SNAPSHOTS[3:], run_times[:4]):
            next_run_time = run_times[run_times.index(row["updated_at"]) + 1]
            valid_to = self.choice(
                [next_run_time, next_run_time, None, self.border_or_null()]
            )
            versions.append(
                {**row, "valid_from": row["updated_at"], "valid_to": valid_to}
            )
        return self.with_copies(versions)

    def counter_batches(self):
        return self.with_copies(
            self.counter_rows(
                200,
                [*SNAPSHOTS[1:], "new"],
                [*BOUNDARY_TIMESTAMPS[4:], EDGE_CASE_TIMESTAMPS[1]],
            )
        )

    def check_rules(self):
        def generate_limit_ranges():
            names = self.some(COUNTER_NAMES)
            bounds = [None, 9, 100, 3000]
            return names and {
                name: self.choice([None, *self.rows(4, low=bounds, high=bounds)])
                for name in names
            }

        return self.rows(
            30,
            ["snapshot_name", "check_no"],
            snapshot_name=[*SNAPSHOTS[:3], "gone"],
            check_no=range(-1, 5),
            label=[None, "total", "month", "month", "week"],
            limit_range=generate_limit_ranges,
            ctl_values_list=lambda: self.some([None, *COUNTER_NAMES]),
            all_diff_limit=[None, None, 0.0, -0.0, 0.1, 0.15, 1.0, -1.0, NAN, INFINITY],
            all_not_decreased=[None, False, True],
            all_not_zero=[None, False, True],
            from_months_ago=[None, None, None, 2, 36],
            until_months_ago=[None, None, None, -1, 1, 2],
        )

    def manifest_nodes(self):
        nodes = self.rows(
            50,
            node_name=NAMES,
            resource_type=[*["model"] * 7, "seed", "snapshot", "source", "test"],
            catalog_name=["analytics", "analytics", "other"],
            schema_name=["mart", "Mart"],
            alias_name=[None, None, "", "e", "tf_b"],
            materialized=[
                None,
                "table",
                "table",
                "view",
                "incremental",
                "table_function",
                "ephemeral",
            ],
            tags=lambda: self.some(
                [
                    None,
                    "reporting",
                    "Reporting",
                    "reporting",
                    "updated_only_manually",
                    "not_updated_by_pubsub",
                ],
                2,
            ),
            min_period_hours=[
                None,
                None,
                0.0,
                -1.0,
                1 / 3,
                0.5,
                1.0,
                2.0,
                1e12,
                NAN,
                INFINITY,
            ],
            post_hooks=lambda: self.some([None, "create_table_function"]),
        )
        ids = [f"node.{i}" for i in range(len(nodes))]
        for i, row in enumerate(nodes):
            # The last nodes may depend on themselves and on later nodes, which introduces cycles.
            candidate_parents = ids[max(0, i - 4) : i if i < 38 else i + 3]
            row.update(
                unique_id=ids[i],
                depends_on=self.some([None, "unknown", *candidate_parents * 2], 4),
            )
        return nodes

    def dag_runs(self):
        return self.rows(
            40,
            ["dag_id", "execution_date"],
            dag_id=DAGS,
            run_id=[f"run {i}" for i in range(12)],
            execution_date=self.lately,
            state=["success", "running"],
            queued_at=self.lately_or_null,
            start_date=self.lately_or_null,
            end_date=self.lately_or_null,
        )

    def task_runs(self):
        return self.rows(
            220,
            ["dag_id", "run_id", "task_id"],
            task_id=[
                pattern % name
                for pattern in ("%s_run", "run_models.%s_run", "%s")
                for name in NAMES
            ],
            dag_id=DAGS,
            run_id=[f"run {i}" for i in range(15)],
            try_number=[0, 1, 2**31 - 1],
            state=[
                None,
                "success",
                "success",
                "success",
                "failed",
                "failed",
                "skipped",
            ],
            start_date=self.lately_or_null,
            end_date=self.lately_or_null,
        )

    def refresh_messages(self):
        def generate_attributes():
            event_type = self.choice([*["transform"] * 6, "Transform", None])
            key = self.choice([*["table-name"] * 9, "table_name"])
            return {
                "event-type": event_type,
                key: self.choice([None, "unknown", *NAMES]),
            }

        def generate_publish_time():
            return (
                self.lately()
                if self.random() < 0.9
                else self.near(self.choice([april(29), april(30)]))
            )

        messages = self.rows(
            260,
            ["message_id"],
            message_id=[*IDS, *range(1000)],
            publish_time=generate_publish_time,
            attributes=generate_attributes,
            payload=PAYLOADS,
        )
        return self.with_copies(messages)

    def catalog_entries(self):
        return self.rows(
            150,
            ["catalog_name", "schema_name", "relation_name", "listed_in"],
            relation_name=[*NAMES, "e", "tf_b", "tf_tf_a", "left over"],
            catalog_name=["analytics", "other", "legacy"],
            schema_name=["mart", "Mart", "mart", "unmanaged"],
            listed_in=["TABLES", "TABLES", "ROUTINES", "OTHER"],
            relation_type=[
                None,
                "BASE TABLE",
                "VIEW",
                "EXTERNAL",
                "TABLE FUNCTION",
                "PROCEDURE",
            ],
            num_rows=[None, 0, 5, 5],
            num_bytes=[None, 2**40, 2**40],
            column_names=lambda: self.some([None, "a", "B", "é", "\U0001f600", "Ａ"]),
        )

    def owner_csv_lines(self):
        lines = [",".join(map(self.choice, CSV_FIELDS)) for _ in range(150)] + [
            "",
            " ",
            ",,,,",
            ",,,",
        ]
        return [(f"file {i % 3}", i // 3 + 1, line) for i, line in enumerate(lines)]

    def query_log(self):
        owner_ids = [
            None,
            "zz",
            *(
                hex_id
                for owner in OWNERS[1:]
                for hex_id in (owner.hex(), owner.hex().upper())
            ),
        ]
        dates = [
            None,
            date.min,
            date.max,
            date(2024, 1, 1),
            *(timestamp.date() for timestamp in BOUNDARY_TIMESTAMPS),
        ]

        def generate_labels():
            names = self.some(["job_type", "additional_info", "node_id"])
            return names and {name: self.choice([None, "", "a"]) for name in names}

        return self.rows(
            120,
            ["job_id"],
            job_id=lambda: str(self.random()),
            created_at=self.border,
            job_labels=generate_labels,
            bytes_billed=[None, 0, 0, 7, -7, 2**40],
            routine_name=[None, "tf_member_events", "member_events_between"],
            owner_ids=lambda: self.some(owner_ids, 5),
            start_date=dates,
            end_date=dates,
        )

    def sales(self):
        keys = [None, *range(9)]
        generate_timestamp = self.border_or_null
        return {
            "orders": self.rows(
                20,
                ["o_orderkey"],
                o_orderkey=range(20),
                o_custkey=keys,
                o_orderstatus=EVENT_TYPES,
                o_orderdate=generate_timestamp,
            ),
            "lineitem": self.rows(
                80,
                l_orderkey=range(20),
                l_partkey=keys,
                l_suppkey=keys,
                l_shipdate=generate_timestamp,
            ),
            "customer": self.rows(
                9, ["c_custkey"], c_custkey=range(9), c_nationkey=[None, 0, 1, 2, 3]
            ),
            "nation": [(0, "NORTH"), (1, "SOUTH"), (2, None)],
            "events": self.rows(
                40,
                event_id=IDS,
                ts=generate_timestamp,
                user_id=keys,
                event_type=EVENT_TYPES,
            ),
        }
