"""A small set of recorded tables in which nearly every row is an edge case.

All data is synthetic, and much of the text is intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfeed.schemas import RATING_FIELDS, TITLE_FIELDS
from reelfeed.sources.dataset import TABLE_SCHEMAS

HOT_KEY = "tt1"
KEYS = [f"tt{n}" for n in range(2, 70)] + [
    None,
    None,
    "",
    "\\N",
    "TT2",
    " tt3 ",
    "tt4\n",
    "x",
]
RATINGS = [
    "7.2",
    "8.2",
    "8",
    "8.0",
    "6.25",
    "1",
    "10.0",
    "9.3",
    "5.5",
    " 6.4 ",
    "0.9",
    "75",
    "-1",
]
RATINGS += ["7,5", "NaN", "1e1", "7.", ".5", "+7", "\t7", "7\n", "٧", "", "\\N", None]
VOTES = ["5", "5", "41", "1200", "999999999", "007", " 41", "12.7", "0", "-0.5", "-3"]
VOTES += ["3000000000", "2k", "", "\\N", None]
NAMES = [
    "Winter Garden",
    "winter  garden ",
    "Winter Gardens",
    "Winter Harden",
    "Winter Gardenn",
]
NAMES += [
    "Winter G\u00e1rden",
    "Winter Ga\u0301rden",
    "Winter Garden\U0001f3ac",
    "Winter Garedn",
]
NAMES += [
    '"Open quote',
    "Back\\slash",
    "Tab\tbed",
    "Two\r\nlines",
    "Episode 1.1",
    "Drama",
    "A B",
]
NAMES += ["Зимний сад", '": 1.50, "', "   ", "", "\\N", None]
YEARS = ["1999"] * 12 + [" 1999.5", "2000", "2004", "-5", "19??", None]
GENRES = [
    "Drama",
    "Drama,Comedy",
    "Comedy,Drama,Drama",
    "War,,Drama",
    " Drama,drama",
    "\\N,War",
]
GENRES += ["A,B,C,D", ",", "", "\\N", None]
SOURCES = [
    "/drop/title.basics.tsv",
    "/drop/title.ratings.tsv",
    "/mirror/title.ratings.tsv",
]
SOURCES += ["late.basics.tsv", "/a/_hid den+%2F=:[1]*.tsv", "/é/ü.tsv", "folder/"]
SOURCES += ["rejected", "", None]

BROKEN_MESSAGES = [
    None,
    "",
    " ",
    "ping",
    "null",
    "[]",
    "{}",
    '{"records": []}',
    '{"records": null, "tconst": "tt5"}',
    '{"records": "text", "tconst": "tt5"}',
    '{"records": {"tconst": "tt5"}}',
    '{"Records": [{"tconst": "tt5"}]}',
    '{"tconst": null}',
    '{"batch_size": 1, "records": [{"tconst": "tt5"}]',
    '{"batch_size": 1, "records": [{"tconst": "tt5"}]} trailing',
    '{"records": [{"tconst": "tt5"}]}{"records": [{"tconst": "tt6"}]}',
    '[{"records": [{"tconst": "tt5"}]}]',
    "{'records': [{'tconst': 'tt5'}]}",
    '{"batch_size": 2, "records": [{"tconst": "tt5", "source_file": "mixed.tsv"}, 7]}',
    '{"batch_size": 2, "records": ["{\\"tconst\\": \\"tt5\\"}", {"tconst": "tt6"}]}',
    '{"batch_size": 1, "records": [null]}',
    '{"batch_size": 1, "records": [{}]}',
    '{"batch_size": 1, "records": [{"TCONST": "tt5", "nested": {"records": [1, {"a": null}]}}]}',
]

TITLE_HEADER = "\t".join(TITLE_FIELDS)
RATING_HEADER = "\t".join(RATING_FIELDS)
FILES = [
    (2, "title.basics.tsv", TITLE_HEADER),
    (2, "title.ratings.tsv", RATING_HEADER),
    (2, "extra.ratings.tsv", "numVotes\ttconst\tnumVotes\tsource_file"),
    (2, "_staged.tsv", "tconst\tTCONST\ta.b\t"),
    (2, ".dotted 100%.tsv", RATING_HEADER),
    (2, "glob[1]*.tsv", RATING_HEADER),
    (2, "old/title.ratings.tsv", RATING_HEADER),
    (2, "folder.tsv/inner.tsv", RATING_HEADER),
    (2, "header only.tsv", RATING_HEADER),
    (10, "title.ratings.tsv", "averageRating\ttconst"),
    (10, "title.basics.tsv", TITLE_HEADER),
    (10, "old/new/deep.tsv", TITLE_HEADER),
    (10, "fixes.txt", RATING_HEADER),
    (10, "no header.tsv", ""),
    (11, "title.ratings.tsv", RATING_HEADER),
    (11, "header only.tsv", RATING_HEADER),
    (11, "UPPER.TSV", RATING_HEADER),
]

# Covers the spring-forward DST transition in New York and the end of a calendar week.
START_TIME = datetime(2025, 3, 9, 1)


class _EdgeCaseGenerator(random.Random):
    def key(self):
        return HOT_KEY if self.random() < 1 / 3 else self.choice(KEYS)

    def moment(self, half_hours: int) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, 999_999]))
        return START_TIME + timedelta(minutes=30 * self.randrange(half_hours)) + jitter

    def rating(self) -> dict:
        return {
            "tconst": self.key(),
            "averageRating": self.choice(RATINGS[:10] + RATINGS),
            "numVotes": self.choice(VOTES[:8] + VOTES),
            "source_file": self.choice([SOURCES[1]] * 10 + SOURCES),
        }

    def title(self) -> dict:
        return {
            "tconst": self.key(),
            "titleType": self.choice(["movie"] * 9 + ["tvEpisode", "Movie", "", None]),
            "primaryTitle": self.choice(NAMES[:9] + NAMES),
            "originalTitle": self.choice(NAMES + [None] * 60),
            "isAdult": self.choice(["0", "0", "1", "2019", " 1", "", None]),
            "startYear": self.choice(YEARS),
            "endYear": self.choice(["\\N", "1998", "2005", "soon"]),
            "runtimeMinutes": self.choice(["90", "45", "0.5", "-1", "90 min", "\\N"]),
            "genres": self.choice(GENRES),
            "source_file": self.choice([SOURCES[0]] * 10 + SOURCES),
        }

    def payload(self, make_record) -> str | None:
        def make_noisy_record():
            fields = make_record() | self.choice(
                [{}, {}, {"numVotes": 12, "extra": [1, None]}]
            )
            return {
                name: value for name, value in fields.items() if self.random() < 0.95
            }

        if self.random() < 0.1:
            message = make_noisy_record()
        else:
            records = [
                make_noisy_record() if self.random() < 0.9 else None
                for _ in range(self.randint(1, 4))
            ]
            count = len(records)
            batch_size = self.choice([count] * 5 + [9, str(count), float(count), None])
            message = {"batch_size": batch_size, "records": records}
        return json.dumps(
            message, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def messages(self, make_record) -> list[dict]:
        batches = [
            (self.choice([2, 9, 10]), self.payload(make_record)) for _ in range(120)
        ]
        batches += [(self.choice([2, 9, 10]), payload) for payload in BROKEN_MESSAGES]
        batches += [(-1, "ping"), (12, '{"tconst": "tt5"}')]
        offsets = self.sample(range(-20, 160), len(batches))
        return [
            {
                "partition_no": int(self.random() < 0.2),
                "offset_no": offset_no,
                "batch_no": batch_no,
                "sent_at": self.moment(6),
                "payload": payload,
            }
            for offset_no, (batch_no, payload) in zip(offsets, batches)
        ]

    def archive(self, make_record) -> list[dict]:
        lines = [self.payload(make_record).replace("\n", " ") for _ in range(30)]
        lines += [*filter(None, BROKEN_MESSAGES), "", lines[0]]
        return self.numbered(lines)

    def numbered(self, lines: list[str]) -> list[dict]:
        line_nos = self.sample(range(-5, 10**12), len(lines))
        return [
            {"line_no": line_no, "line_text": line}
            for line_no, line in zip(line_nos, lines)
        ]

    def file_lines(self, header: str) -> list[dict]:
        def make_line() -> str:
            record = self.title() | self.rating()
            fields = [record.get(name) or "" for name in header.split("\t")] + [
                "surplus"
            ]
            num_fields = self.choice([len(fields) - 1] * 6 + [1, len(fields)])
            return "\t".join(fields[:num_fields]).replace("\n", "").replace("\r", "")

        return self.numbered(
            [make_line() for _ in range(40)] + ["", "", " ", "\t\t", header, header]
        )

    def dump(self, make_record) -> list[dict]:
        rows = [
            make_record() | {"row_no": row_no}
            for row_no in self.sample(range(10**6), 200)
        ]
        return rows + rows[:5] + rows[:1] * 25

    def update_log(self) -> list[dict]:
        rows = [self.rating() | {"sent_at": self.moment(60)} for _ in range(400)]
        rows += rows[:40] + rows[:1] * 20
        delays = [
            timedelta(minutes=minutes) for minutes in (0, 0, 0, 30, 60, 90, 2000, -60)
        ]
        return [
            row
            | {
                "update_id": update_id,
                "received_at": row["sent_at"] + self.choice(delays),
            }
            for row, update_id in zip(rows, self.sample(range(10**6), len(rows)))
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    files = [
        {
            "file_id": 100 - i,
            "delivery_no": delivery_no,
            "file_path": path,
            "header_text": header,
        }
        for i, (delivery_no, path, header) in enumerate(FILES)
    ]
    lines = [
        line | {"file_id": file["file_id"]}
        for file in [
            *files,
            {"file_id": 999, "file_path": "", "header_text": RATING_HEADER},
        ]
        if file["file_path"] != "header only.tsv"
        for line in generator.file_lines(file["header_text"])
    ]
    title_archive = generator.archive(generator.title)
    bulk_messages = generator.messages(
        lambda: generator.choice([generator.title, generator.rating])()
    )
    for message, line in zip(bulk_messages[:5], title_archive):
        message["payload"] = line["line_text"]
    return {
        "tsv_files": files,
        "tsv_lines": lines,
        "bulk_messages": bulk_messages,
        "update_messages": generator.messages(generator.rating),
        "title_archive": title_archive,
        "rating_archive": generator.archive(generator.rating),
        "titles": generator.dump(generator.title),
        "ratings": generator.dump(generator.rating),
        "rating_updates": generator.update_log(),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every recorded table to Parquet, empty if omitted. Requires an active SparkSession."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        renamed_table = table.rename_columns(
            [column.lower() for column in table.column_names]
        )
        pq.write_table(renamed_table, folder / f"{name}.parquet", row_group_size=64)
    return str(folder)
