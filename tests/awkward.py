"""Small synthetic test tables with nulls, duplicates, skewed keys, orphaned foreign keys and edge-case values."""

import json
import random
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pairmill.sources.tables import SCHEMAS, table_path
from tests.support import make_answer

NAN, INF = float("nan"), float("inf")
HOT_SEED = "Why is this asked so often?"
LATE_SEED = "When is it answered at last?"
SEEDS = [
    *(f"What is topic {i}?" for i in range(25)),
    "what is topic 1?",
    "Lone",
    "cost {seed} $1 \\n {0} 100%s",
    "ends in # no comment",
    "Über 🙂 かな?",
    make_answer("long", 198),
]
OUTPUT_FILES = [
    "generated.parquet",
    "shared.parquet",
    "",
    "sub/dir=1 ü%.parquet",
    "007",
]
PAIR_IDS = [(i - 200) * 2**40 for i in range(400)]
PADDING = [
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\x1f\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
]


def _get_arrow_schema(table_name):
    columns = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace(" long", " bigint")
    )
    columns = columns.replace(
        "array<struct<instruction: string, source_seed: string>>",
        "struct(instruction text, source_seed text)[]",
    )
    columns = columns.replace("array<string>", "text[]").replace(
        "array<float>", "float[]"
    )
    with duckdb.connect() as conn:
        conn.execute(f"create table shape ({columns})")
        return pa.table(conn.sql("from shape")).schema


def write_tables(output_dir, tables):
    """Write all project tables to Parquet from ``{name: [row as dict, ...]}``. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), _get_arrow_schema(name)),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


class _EdgeCaseTableFactory(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def moment(self):
        # The first timestamp falls in New York's daylight saving time gap.
        return self.one_of(
            datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 21, 23, 59, 59)
        ) + timedelta(seconds=self.randrange(3) / 2)

    def seed_text(self):
        return HOT_SEED if self.random() < 1 / 3 else self.choice(SEEDS)

    def lineage(self):
        return (
            self.one_of(None, "", f" {SEEDS[0]}")
            if self.random() < 0.1
            else self.seed_text()
        )

    def instruction(self):
        return (
            self.one_of("", "Lone", make_answer("i", 200), make_answer("i", 201))
            if self.random() < 0.1
            else self.choice(SEEDS[:25])
        )

    def output(self):
        edge_cases = [
            None,
            "",
            " \n",
            *(make_answer("n", n_words) for n_words in (39, 40, 600, 601)),
            make_answer("straße"),
            make_answer("strasse"),
        ]
        refusals = [
            "🙂 Hi'm sorry ",
            "AS AN AI LANGUAGE MODELS ",
            "as an aid, I cant help with that ",
            "I won't create",
            "I’m sorry ",
        ]
        text = self.one_of(
            make_answer("stock"),
            make_answer(self.randrange(150)),
            make_answer(self.randrange(150)),
            self.one_of(
                self.choice(edge_cases),
                self.choice(refusals) + make_answer("r"),
                make_answer('"\\\x01\r\N{LINE SEPARATOR}é🙂', 20),
            ),
        )
        return text and self.choice(PADDING) + self.one_of(
            text, text, text.upper()
        ) + self.choice(PADDING)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def lines(self, lines_by_path):
        rows = [
            dict(file_path=path, line_no=i * i * 50, line_text=text)
            for path, texts in lines_by_path.items()
            for i, text in enumerate(texts, 1)
        ]
        return [
            dict(row, line_id=i - 20)
            for i, row in enumerate(self.sample(rows, len(rows)))
        ]

    def experiments(self):
        settings = [
            {},
            dict(
                seed_files=["b.txt", None, "gone.txt", "Z.txt", "b.txt"],
                samples_per_seed=8,
                batch_size=3,
                examples_file="good.jsonl",
                system_prompt=" ",
                experiment_name="",
                student_model="org/sub/model",
                output_file=OUTPUT_FILES[3],
            ),
            dict(
                seed_files=["é.txt"],
                dedup_strategy="semantic",
                semantic_threshold=0.5,
                batch_size=1000,
                output_file="",
                examples_file="two.jsonl",
                resume=False,
                teacher_model="wide",
                iters=0,
            ),
            dict(
                dedup_strategy="semantic",
                semantic_threshold=-1.5,
                min_output_tokens=0,
                filter_refusals=False,
                augment=False,
                examples_file="good.jsonl",
                max_examples=-1,
                system_prompt="Be brief.",
                output_file="shared.parquet",
            ),
            dict(
                dedup_strategy="none",
                max_output_tokens=1000,
                min_instruction_tokens=0,
                samples_per_seed=1,
                examples_file="",
                system_prompt="",
                output_file="shared.parquet",
                student_model="",
                valid_split=0.9,
            ),
            dict(
                dedup_strategy="semantic",
                semantic_threshold=NAN,
                output_file="007",
                examples_file="two.jsonl",
                max_examples=1,
            ),
            dict(min_output_tokens=50, max_output_tokens=41, samples_per_seed=-2),
            dict(dedup_strategy="Exact"),
            dict(batch_size=-1),
            dict(seed_files=[]),
            dict(seed_files=["done.txt"]),
            *(
                dict(examples_file=path)
                for path in ("bad.jsonl", "blank.jsonl", "gone.jsonl")
            ),
        ]
        return [dict(row, experiment_id=i) for i, row in enumerate(settings, 1)]

    def seed_lines(self):
        def make_lines(count):
            return [
                self.choice(PADDING)
                + self.one_of("", "# note", *[self.seed_text()] * 6)
                + self.one_of("", "\r")
                for _ in range(count)
            ]

        paths = (
            "seeds/general_knowledge.txt",
            "b.txt",
            "Z.txt",
            "é.txt",
            "\N{FULLWIDTH TILDE}.txt",
            "🙂.txt",
        )
        return self.lines(
            {
                **{path: make_lines(25) for path in paths},
                "done.txt": [SEEDS[3]],
                "late.txt": [LATE_SEED],
            }
        )

    def example_lines(self):
        valid_lines = [
            json.dumps(
                {
                    "output": f" 🙂{make_answer(i, 30)}\n",
                    "instruction": f"Ask {i % 9}",
                    "extra": [i],
                }
            )
            for i in range(12)
        ]
        malformed_lines = [
            '{"instruction": 1, "instruction": "a", "output": "b"}',
            '{"instruction": "a", "output": "b", "output": null}',
            '{"instruction": "a", "output": "b"} x',
            '{"Instruction": "a", "output": "b"}',
            '{"instruction": "\\t", "output": 2}',
            '["instruction", "output"]',
            "{'instruction': 'a'}",
            "null",
        ]
        return self.lines(
            {
                "good.jsonl": [*valid_lines, " ", f"\x1c{valid_lines[0]} "],
                "two.jsonl": valid_lines[:2],
                "bad.jsonl": malformed_lines,
                "blank.jsonl": ["", "\t"],
            }
        )

    def raw_pairs(self):
        rows = [
            dict(
                pair_id=pair_id,
                experiment_id=self.one_of(1, 2, 3, 3, 4, 5, 6, 7, 8, 99),
                batch_id=max(self.randrange(-20, 40), 0),
                instruction=self.instruction(),
                output=self.output(),
                source_seed=self.lineage(),
                teacher_model=self.one_of(None, "", "big", "Big"),
                generated_at=self.moment(),
            )
            for pair_id in PAIR_IDS
        ]
        # One seed is always rejected, with a tie between two reasons; another first succeeds on its fourth attempt.
        overrides = [("Never answered?", output) for output in ("short", None)] + [
            (LATE_SEED, output) for output in ("", "", "", make_answer("late"))
        ]
        for row, (seed, output) in zip(rows[20:], overrides):
            row.update(instruction=seed, source_seed=seed, output=output)
        return self.with_repeats(rows)

    def output_vectors(self):
        rng = np.random.default_rng(3)
        axes = rng.standard_normal((6, 64))

        def make_vector():
            angle = self.random() * 3
            arc_point = np.cos(angle) * axes[0] + np.sin(angle) * axes[1]
            values = (
                self.one_of(
                    arc_point, self.choice(axes) + rng.normal(0, 0.28, 64), axes[2]
                )
                * self.one_of(1, 1e-25, 1e25)
            ).tolist()
            invalid_vectors = [
                None,
                [],
                [0.0] * 64,
                values[:63],
                values + [1.0],
                *(
                    [invalid_value, *values[1:]]
                    for invalid_value in (None, NAN, INF, -INF)
                ),
            ]
            return self.choice(invalid_vectors) if self.random() < 0.15 else values

        return [
            dict(pair_id=pair_id, embedding=make_vector())
            for pair_id in [*PAIR_IDS[10:], 1]
        ]

    def teacher_calls(self):
        def make_response_body():
            valid_body = json.dumps(
                {
                    "choices": [
                        {"message": {"content": self.output()}},
                        self.one_of({}, 7),
                    ]
                }
            )
            malformed_bodies = [
                '{"choices": []}',
                '{"choices": [{"message": "text"}]}',
                '{"choices": [{"message": {"content": 5}}]}',
                '{"choices": [{"message": {}}]}',
                f"[{valid_body}]",
                valid_body + "}",
                valid_body[:-1],
                "<html>",
                None,
            ]
            return self.choice(malformed_bodies) if self.random() < 0.2 else valid_body

        return self.with_repeats(
            [
                dict(
                    request_id=request_id,
                    attempt=attempt,
                    batch_id=request_id // 2 + (self.random() < 0.1),
                    experiment_id=self.one_of(1, 3, 99),
                    instruction=self.instruction(),
                    source_seed=self.lineage(),
                    called_at=self.moment(),
                    http_status=self.one_of(200, 200, 200, 429, 429, 500, None),
                    response_body=make_response_body(),
                )
                for request_id in range(160)
                for attempt in self.sample(
                    range(1, 90), 80 if request_id == 0 else self.randint(1, 5)
                )
            ]
        )

    def teacher_batches(self):
        def make_request():
            return self.one_of(
                None,
                dict(instruction=None),
                *[dict(instruction=self.instruction(), source_seed=self.lineage())] * 8,
            )

        return self.with_repeats(
            [
                dict(
                    batch_id=batch_id,
                    experiment_id=1,
                    teacher_model=self.one_of(None, "big"),
                    finished_at=self.moment(),
                    requests=[make_request() for _ in range(self.randrange(9))],
                    error_text=self.one_of("", "boom", *[None] * 6),
                    outputs=self.one_of(
                        None, *[[self.output() for _ in range(self.randrange(10))]] * 6
                    ),
                )
                for batch_id in range(40)
            ]
        )

    def stored_pairs(self):
        rows = [
            dict(
                stored_id=i * 3,
                output_file=self.choice(OUTPUT_FILES),
                instruction=self.instruction(),
                output=self.output() or "",
                source_seed=self.one_of(None, "", f"{SEEDS[9]} ", *SEEDS[:6]),
                teacher_model=self.one_of(None, "", "big", "small"),
            )
            for i in range(70)
        ]
        return [
            *rows,
            dict(
                rows[0],
                stored_id=-1,
                output_file="generated.parquet",
                source_seed=SEEDS[3],
            ),
        ]

    def dataset_files(self):
        files = [
            ("data", "b.parquet", ["OUTPUT", "prompt", "Output", "system"]),
            ("data", "a.parquet", ["Output", None, "prompt", "OUTPUT", "prompt"]),
            ("data", "c.parquet", ["question", "answer", "System"]),
            ("data", "none.parquet", []),
            ("data", "old/d.parquet", ["instruction", "output"]),
            ("x/y z=1", ".parquet", ["user", "assistant", "input", "SYSTEM"]),
            ("padded", "a.parquet", [" instruction", "output"]),
            ("unread", "a.PARQUET", ["instruction", "output"]),
            ("lone", "a.parquet", ["instruction", "output"]),
            ("rowless", "a.parquet", ["instruction", "output"]),
        ]
        return [
            dict(file_id=i, data_dir=data_dir, file_name=name, column_names=columns)
            for i, (data_dir, name, columns) in enumerate(files)
        ]

    def dataset_rows(self):
        rows = [
            dict(
                row_id=row_id,
                file_id=self.one_of(*range(8), 5, 99),
                cells=[
                    self.one_of(None, "", "7", self.output())
                    for _ in range(self.randrange(8))
                ],
            )
            for row_id in range(250)
        ]
        return [*rows, dict(row_id=-1, file_id=8, cells=["only", "one"])]

    def train_runs(self):
        return [
            dict(
                run_id=run_id,
                experiment_id=self.one_of(None, 1, 2, 3, 5, 99),
                started_at=self.moment(),
                data_dir=self.one_of(
                    None,
                    None,
                    "x/y z=1",
                    "x/y z=1",
                    "padded",
                    "unread",
                    "lone",
                    "rowless",
                    "gone",
                ),
                student_model=self.one_of(None, "", "plain", "a/b/"),
                adapter_path=self.one_of(None, None, "", "mine"),
                iters=self.one_of(None, 0, 7),
                student_batch_size=self.one_of(None, 0, 1000),
                num_layers=self.one_of(None, -1),
                learning_rate=self.one_of(None, 0.0),
                valid_split=self.one_of(
                    None, None, 0.0, -1.0, 1e-30, 0.9, 1.0, 2.0, NAN, INF
                ),
            )
            for run_id in range(60)
        ]

    def train_reports(self):
        def make_metric():
            return self.one_of(
                None,
                NAN,
                INF,
                -1e300,
                -2.0,
                0.0,
                0.5,
                0.5,
                0.5000001,
                1e300,
                self.random(),
            )

        return self.with_repeats(
            [
                dict(
                    report_id=report_id,
                    run_id=max(self.randrange(-30, 70), 0),
                    kind=self.one_of("train", "val", "val", "Val"),
                    reported_at=self.moment(),
                    iteration=self.one_of(None, -5, 10, 10, 20),
                    train_loss=make_metric(),
                    val_loss=make_metric(),
                    learning_rate=make_metric(),
                    trained_tokens=self.one_of(None, 2**40),
                    peak_memory=make_metric(),
                )
                for report_id in range(400)
            ]
        )

    def weights(self, count):
        return [self.randrange(-64, 65) / 32 for _ in range(count)]

    def language_models(self):
        base_tokens = ["<unknown>", "<end>", "<system>", "<user>", "o"]
        vocab = [
            *base_tokens,
            " ",
            " a",
            " a-",
            "a-1",
            "",
            None,
            " a",
            "-",
            ".*",
            "🙂",
            "\n",
            "topic",
            "to",
            " is",
        ]

        def make_model(model_id, name, **overrides):
            matrices = {
                field: self.weights(3 * len(vocab)) for field in ("embedding", "head")
            }
            defaults = dict(
                pieces=vocab,
                decay=[0.0, 0.5, 0.875],
                layers=self.weights(27),
                **matrices,
            )
            return dict(model_id=model_id, model_name=name) | defaults | overrides

        return [
            make_model(9, "base-student", pieces=[*base_tokens, *"abcdefghijklmn"]),
            make_model(1, "base-student"),
            make_model(2, "big"),
            make_model(3, None),
            make_model(4, "short-head", head=self.weights(5)),
            make_model(5, "not-finite", layers=[NAN, None, INF, *self.weights(6)]),
            make_model(
                6,
                "hollow",
                pieces=base_tokens,
                decay=[],
                embedding=[],
                head=[],
                layers=[],
            ),
        ]

    def saved_adapters(self):
        specs = [
            ("base-student", 1, 9, 9),
            ("big", 2, 12, 12),
            ("big", 2, 12, 6),
            ("big", 1, 12, 12),
        ]
        specs += [
            (name, 1, 3, 3) for name in ("Big", "short-head", "not-finite", "hollow")
        ]
        specs += [("big", 0, 0, 0), ("big", 2, 7, 7)]
        return [
            dict(
                adapter_id=i,
                adapter_path=f"adapters/{i}",
                model_name=name,
                adapter_rank=rank,
                down=self.weights(down_size),
                up=self.weights(up_size),
            )
            for i, (name, rank, down_size, up_size) in enumerate(specs)
        ]


def write_edge_case_tables(output_dir, random_seed=11):
    factory = _EdgeCaseTableFactory(random_seed)
    return write_tables(
        output_dir, {name: getattr(factory, name)() for name in SCHEMAS}
    )
