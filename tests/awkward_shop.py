"""A small synthetic test dataset covering every input table: few distinct keys, many collisions and malformed text."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.sources.tables import TABLE_SCHEMAS

USER_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 0, -7, 2**63 - 1]
ITEM_IDS = [10, 10, 10, 10, 20, 30, 40, 50, 60, 70, 0, -(2**63)]
CRAWLER_USER_ID = 99

EDGE_CASE_TIMES = [
    None,
    "",
    "NULL",
    "2014-12-16",
    "2014-12-16 24",
    "2014-12-16 7",
    "2014-12-16T07",
    "2014-12-16 07\n",
    "2014-12-16 07:00",
    " 2014-12-16 07",
    "2014/12/16 07",
    "2014-11-31 07",
    "2015-02-29 07",
    "2014-11-28 noon",
    "2014-11-27",
    "2014-11-2",
    "２０１４-１２-１６ ０７",
    "0000-01-01 00",
    # Valid values: the minimum timestamp, a pre-epoch hour, a leap day, and an hour skipped by daylight saving time.
    "0001-01-01 00",
    "1969-12-31 23",
    "2016-02-29 12",
    "2015-03-08 02",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "x",
    "NaN",
    "-1",
    "+1",
    "2.5",
    "3.00",
    "1e2",
    "３",
    "3\n",
    "\t3",
    "9" * 10,
    "007",
    " 2.0 ",
]
EDGE_CASE_IDS = ["", "x", "-1", "1.0", " 1", "0010", "9" * 18, "9" * 19, "１"]
LOG_HEADERS = [
    "user_id,item_id,behavior_type,time",
    ",time,area,item_id,user_id,behavior_type",
    "user_id,item_id,item_id,behavior_type,time,",
    "user_id,item_id,time",
    "User_ID,item_id,behavior_type,time",
]
CATALOG_HEADERS = ["item_id", ",area,item_id", "item_id,item_id", "item"]
RUN_LINES = [
    "user_id,item_id",
    "1,10",
    "01,010",
    "2,20",
    "2,20,1",
    "2, 20",
    "test f1:0.5",
    "test f1:0.75",
    "test f1:nan",
    "test f1:1",
    "test weightedPrecision:0.25",
    "test weightedRecall:0.125 ",
    "",
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path, empty: bool = False) -> str:
        """Write every table as Parquet, with no rows if `empty` is set. Requires an active Spark session."""
        for name, schema in TABLE_SCHEMAS.items():
            extra_ddl = (
                ", item_category bigint"
                if name in ("behavior_log", "item_catalog")
                else ""
            )
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema + extra_ddl))
            records = (
                []
                if empty
                else [
                    dict(zip(arrow_schema.names, row, strict=True))
                    for row in getattr(self, name)()
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
            )
        return str(folder)

    def _mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.06
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _pair(self) -> tuple:
        return self.random.choice(USER_IDS), self.random.choice(ITEM_IDS)

    def _pair_or_nulls(self) -> list:
        return [self._mostly(key, [None], 0.03) for key in self._pair()]

    def _hour(self, start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=self.random.randrange(days),
            hours=self.random.choice([0, 0, 1, 12, 23, 23]),
        )

    def _action(self, hour: datetime) -> tuple:
        behavior_type = self._mostly(
            self.random.choice([1, 1, 1, 2, 3, 3, 4]), [None, 0, 5, -1], 0.03
        )
        return (
            *self._pair_or_nulls(),
            behavior_type,
            self._mostly(f"{hour:%Y-%m-%d %H}", EDGE_CASE_TIMES),
        )

    def _count(self, high_value: int) -> object:
        count = self.random.choice([0, 0, 1, 1, 2, high_value])
        return self._mostly(
            self.random.choice([f"{count}", f"{count}.0", f" {count} "]),
            EDGE_CASE_NUMBERS,
            0.04,
        )

    def behavior_log(self) -> list[tuple]:
        actions = [
            self._action(self._hour(datetime(2014, 12, 11), 8)) for _ in range(900)
        ]
        actions += [
            self._action(self._hour(datetime(2014, 11, 21), 9)) for _ in range(400)
        ]
        actions += [(1, 10, 1, time) for time in EDGE_CASE_TIMES] + [
            (None, 10, 4, "2014-11-28 05")
        ]
        actions += [
            (CRAWLER_USER_ID, item_id, 1, f"2014-12-15 {item_id % 3:02}")
            for item_id in range(200)
        ]
        for user_id, num_purchases in ((104, 4), (105, 5), (119, 19), (120, 20)):
            actions += [
                (user_id, 10, 4, f"2014-12-16 {hour:02}")
                for hour in range(num_purchases)
            ]
        actions += [(2, 20, 3, "2014-12-16 23")] * 800
        self.random.shuffle(actions)
        return [
            (*action, self._mostly((action[1] or 0) % 3, [None])) for action in actions
        ]

    def item_catalog(self) -> list[tuple]:
        return [
            (item_id, None)
            for item_id in [10] * 30 + [20, 20, 30, 40, 50, 0, -(2**63), 777, None]
        ]

    def behavior_feed(self) -> list[tuple]:
        deliveries = []
        for _ in range(900):
            received_hour = self._hour(datetime(2014, 12, 19), 12)
            lag_hours = self._mostly(0, [-9000, -1, 1, 24, 71, 72, 240], 0.5)
            jitter = timedelta(seconds=self.random.choice([0, 1, 3599]))
            deliveries.append(
                (
                    received_hour + jitter,
                    *self._action(received_hour - timedelta(hours=lag_hours)),
                )
            )
        deliveries += [
            (ts + timedelta(days=self.random.randrange(5)), *action)
            for ts, *action in deliveries[:200]
        ]
        for day in range(19, 31):
            deliveries += [
                (datetime(2014, 12, day, 6), 105, 10, 4, f"2014-12-{day} 0{hour}")
                for hour in (1, 2)
            ]
        self.random.shuffle(deliveries)
        return [
            (delivery_id, *delivery) for delivery_id, delivery in enumerate(deliveries)
        ]

    def catalog_updates(self) -> list[tuple]:
        change_types = [
            "add",
            "remove",
            " ADD ",
            "Remove",
            "add\n",
            "\tremove",
            "hold",
            "",
            None,
        ]
        updates = [
            (
                update_id,
                self._pair_or_nulls()[1],
                self.random.choice(change_types),
                self._hour(datetime(2014, 12, 19), 1),
            )
            for update_id in range(40)
        ]
        updates += [
            (40, 60, "add", datetime(2014, 12, 21)),
            (41, 10, "remove", datetime(2014, 12, 21)),
        ]
        return updates + updates[:10]

    def _file(self, lines: list[str]) -> str:
        line_sep = self.random.choice(["\n", "\r\n"])
        return (
            self.random.choice(["", line_sep])
            + line_sep.join(lines)
            + self.random.choice(["", line_sep])
        )

    def _headed_file(self, header: str, num_rows: int) -> str:
        lines = [header]
        for _ in range(num_rows):
            user_id, item_id, behavior_type, time = self._action(
                self._hour(datetime(2014, 12, 13), 6)
            )
            values = {
                "user_id": user_id,
                "item_id": item_id,
                "behavior_type": behavior_type,
                "time": time,
            }
            line = ",".join(
                str(self._mostly(values.get(name, ""), EDGE_CASE_IDS, 0.02))
                for name in header.split(",")
            )
            lines.append(
                self._mostly(
                    line, ["", " ", header, line + ",", line[:5], line + "\r"], 0.1
                )
            )
        return self._file(lines)

    def csv_files(self) -> list[tuple]:
        files = [("log", self._headed_file(header, 150)) for header in LOG_HEADERS]
        files += [
            ("catalog", self._headed_file(header, 8)) for header in CATALOG_HEADERS
        ]
        files += [
            ("run", self._file(self.random.choices(RUN_LINES, k=12))) for _ in range(6)
        ]
        files += [
            (kind, text)
            for kind in ("log", "catalog", "run")
            for text in (None, "", "\r\n", LOG_HEADERS[0])
        ]
        return [(f"odd name/{index} ü.csv", *file) for index, file in enumerate(files)]

    def sampled_examples(self) -> list[tuple]:
        names = ["train", "train", "test", "test", "long", "Train"]
        return [
            (
                row_id,
                self.random.choice(names),
                *self._pair_or_nulls(),
                *map(self._count, (999_999_999, 1, 1, 20, 3, 1)),
            )
            for row_id in range(900)
        ]

    def scoring_examples(self) -> list[tuple]:
        return [
            (row_id, *self._pair_or_nulls(), *map(self._count, (1, 9, 1, 5)))
            for row_id in range(300)
        ]

    def past_runs(self) -> list[tuple]:
        days = [16, 16, 16, 16, 16, 17, 17, 1]
        return [(run_id, date(2014, 12, day)) for run_id, day in enumerate(days, 1)]

    def past_predictions(self) -> list[tuple]:
        run_ids = [1, 2, 3, 6, 8, 77]
        values = [0.0, 1.0, 1.0, 0.3, -1.0, float("nan")]
        predictions = [
            (self.random.choice(run_ids), *self._pair(), self.random.choice(values))
            for _ in range(900)
        ]
        return [*predictions, (4, 1, 10, 0.0)]

    def past_holdouts(self) -> list[tuple]:
        edge_cases = [None, float("nan"), 2.0, -0.0, -0.5, 0.5]
        holdouts = [(5, 0, 1, 10, 0.0, 0.0, 0.2), (5, 0, 1, 20, 0.0, 1.0, 0.7)]
        holdouts += [(6, 3, 1, 10, 1.0, 0.0, 1.0), (7, 0, 1, 10, None, None, None)]
        for _ in range(600):
            score = self.random.randrange(21) / 20
            values = [float(self.random.random() < score), float(score > 0.5), score]
            run_id = self.random.choice([1, 1, 1, 2, 3])
            fold = self.random.randrange(5)
            holdouts.append(
                (
                    run_id,
                    fold,
                    *self._pair(),
                    *[self._mostly(value, edge_cases) for value in values],
                )
            )
        return holdouts
