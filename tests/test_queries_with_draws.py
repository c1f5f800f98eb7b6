"""Tests for queries that sample or shuffle rows, checking invariants that must hold for any random seed."""

import json
from collections import Counter
from itertools import batched, count

import pytest

from pairmill.operators.requests import PARAPHRASE_TEMPLATES
from pairmill.queries import datasets, generation, planning, seeds
from pairmill.queries.datasets_sql import FOLDER_TEXTS
from pairmill.queries.generation_sql import GENERATE_DATASET
from pairmill.queries.planning_sql import (
    EXAMPLE_FILE_CHECK,
    EXAMPLE_LINE_VERDICTS,
    PLAIN_REQUESTS,
)
from pairmill.queries.seeds_sql import SEED_PROMPTS
from tests import by_hand
from tests.support import (
    to_multiset,
    read_distinct_pairs,
    group_rows,
    sort_rows,
    sql_rows,
    read_table_rows,
)


def _paraphrases(seed):
    return [template.replace("{seed}", seed) for template in PARAPHRASE_TEMPLATES]


def _pending_lines(folder):
    completed_seeds = {
        pair.source_seed for pair in read_table_rows(folder, "stored_pairs")
    }
    return [
        line
        for line in sql_rows(folder, f"{SEED_PROMPTS} order by seq")
        if line.seed not in completed_seeds
    ]


def _make_answer_lookup(folder):
    pairs_by_seed = group_rows(read_distinct_pairs(folder), "source_seed")
    return lambda seed, answer_no: (
        (pairs_by_seed[seed][answer_no - 1].output or "")
        if answer_no <= len(pairs_by_seed[seed])
        else ""
    )


def _train_size(record_count):
    return max(1, int(record_count * (1 - 0.1)))


@pytest.mark.parametrize(
    ("query", "samples"),
    [(seeds.expand_paraphrases, 3), (seeds.expand_paraphrases_padded, 8)],
)
def test_each_line_is_expanded_with_distinct_templates(rows_of, folder, query, samples):
    expanded = group_rows(sorted(rows_of(query)), "line_id")
    lines = sql_rows(folder, SEED_PROMPTS)
    assert set(expanded) == {line.line_id for line in lines}
    for line in lines:
        rows = expanded[line.line_id]
        assert [row.sample_no for row in rows] == list(range(1, samples + 1))
        assert len({row.template_no for row in rows[:6]}) == min(samples, 6)
        assert all(
            (row.source_seed, row.instruction)
            == (line.seed, _paraphrases(line.seed)[row.template_no - 1])
            for row in rows
        )


def test_examples_are_sampled_from_valid_files_and_prepended_to_prompts(
    rows_of, folder
):
    examples_by_experiment = group_rows(
        sorted(rows_of(planning.sample_examples)), "experiment_id"
    )
    valid_files = {
        file.file_path
        for file in sql_rows(folder, EXAMPLE_FILE_CHECK)
        if file.status == "ok"
    }
    lines_by_file = group_rows(
        sql_rows(folder, f"{EXAMPLE_LINE_VERDICTS} order by line_no"), "file_path"
    )
    prompt_prefixes = {}
    for experiment in read_table_rows(folder, "experiments"):
        candidates = [
            (line.line_id, line.instruction, line.output)
            for line in lines_by_file[experiment.examples_file]
            if line.file_path in valid_files
        ]
        max_examples = (
            5 if experiment.max_examples is None else max(experiment.max_examples, 0)
        )
        rows = examples_by_experiment[experiment.experiment_id]
        sampled = [(row.line_id, row.instruction, row.output) for row in rows]
        assert [(row.example_no, row.available) for row in rows] == [
            (i + 1, len(candidates)) for i in range(min(max_examples, len(candidates)))
        ]
        assert (
            sampled == candidates
            if len(candidates) <= max_examples
            else len(set(sampled) & set(candidates)) == max_examples
        )
        system_messages = (
            [("system", experiment.system_prompt)] if experiment.system_prompt else []
        )
        prompt_prefixes[experiment.experiment_id] = system_messages + [
            message
            for _, *texts in sampled
            for message in zip(("user", "assistant"), texts)
        ]

    expected = [
        (pair.pair_id, message_no, *message)
        for pair in read_distinct_pairs(folder)
        for message_no, message in enumerate(
            [*prompt_prefixes.get(pair.experiment_id, []), ("user", pair.instruction)],
            1,
        )
    ]
    assert sort_rows(rows_of(planning.prompt_messages)) == expected


def test_planned_requests_match_settings_and_dry_run_preview(rows_of, folder):
    planned = {
        (row.experiment_id, row.request_no): row
        for row in rows_of(planning.plan_requests)
    }
    examples_by_experiment = group_rows(
        sorted(rows_of(planning.sample_examples)), "experiment_id"
    )
    expected = sql_rows(folder, f"from {PLAIN_REQUESTS}")
    assert len(planned) == len(expected)
    paraphrase_counts = Counter()
    for request in expected:
        row = planned[request.experiment_id, request.request_no]
        assert (row.batch_no, row.sample_no, row.source_seed) == (
            request.batch_no,
            request.sample_no,
            request.seed,
        )
        assert row.message_count == 1 + 2 * len(
            examples_by_experiment[row.experiment_id]
        ) + bool(request.system_prompt)
        is_paraphrased = request.augment is not False and request.samples_per_seed > 1
        assert row.instruction in (
            _paraphrases(request.seed) if is_paraphrased else [request.seed]
        )
        paraphrase_counts[row.experiment_id, request.seq, row.instruction] += (
            is_paraphrased and row.sample_no <= 6
        )
    assert max(paraphrase_counts.values()) == 1

    request_counts = Counter(experiment_id for experiment_id, _ in planned)
    previews = []
    for (experiment_id, request_no), row in sorted(planned.items()):
        examples = examples_by_experiment[experiment_id]
        first_example = (
            (examples[0].instruction, examples[0].output[:120] + "...")
            if examples
            else (None, None)
        )
        if request_no <= 5:
            previews.append(
                (
                    experiment_id,
                    request_no,
                    row.source_seed,
                    row.instruction,
                    request_counts[experiment_id],
                    len(examples),
                    *first_example,
                )
            )
    assert sort_rows(rows_of(generation.generate_dry_run)) == previews


def test_paraphrased_generation_returns_outcome_for_every_request(rows_of, folder):
    outcomes = {
        (row.line_id, row.sample_no): row
        for row in rows_of(generation.generate_dataset_paraphrased)
    }
    requests = [
        (line, sample_no) for line in _pending_lines(folder) for sample_no in (1, 2, 3)
    ]
    get_answer = _make_answer_lookup(folder)
    assert (
        len({(row.line_id, row.instruction) for row in outcomes.values()})
        == len(outcomes)
        == len(requests)
    )
    for batch_no, batch in enumerate(batched(requests, 8), 1):
        rows = [outcomes[line.line_id, sample_no] for line, sample_no in batch]
        assert [(row.batch_no, row.source_seed, row.output) for row in rows] == [
            (batch_no, line.seed, get_answer(line.seed, sample_no))
            for line, sample_no in batch
        ]
        assert all(row.instruction in _paraphrases(row.source_seed) for row in rows)
        assert [row.fate for row in rows] == by_hand.expected_batch_outcomes(
            [(row.instruction, row.output) for row in rows]
        )


def test_generate_until_done_matches_sequential_reference(rows_of, folder):
    pending_seeds = [line.seed for line in _pending_lines(folder)]
    get_answer = _make_answer_lookup(folder)
    completed = {}
    for run_no in count(1):
        pairs = [
            (seed, get_answer(seed, 3 * (run_no - 1) + sample_no))
            for seed in pending_seeds
            if seed not in completed
            for sample_no in (1, 2, 3)
        ]
        outcomes = [
            outcome
            for batch in batched(pairs, 8)
            for outcome in by_hand.expected_batch_outcomes(batch)
        ]
        stored_counts = Counter(
            seed for (seed, _), outcome in zip(pairs, outcomes) if outcome == "stored"
        )
        if not stored_counts:
            break
        completed.update(
            {seed: (run_no, pair_count) for seed, pair_count in stored_counts.items()}
        )
    assert run_no > 2
    assert sort_rows(rows_of(generation.generate_until_done)) == [
        (seed, *completed.get(seed, (None, 0))) for seed in sorted(set(pending_seeds))
    ]


def test_training_files_include_all_existing_and_new_pairs(rows_of, folder):
    expected_counts = Counter(
        (pair.instruction, pair.output)
        for pair in read_table_rows(folder, "stored_pairs")
        + sql_rows(folder, GENERATE_DATASET)
    )
    rows = rows_of(generation.generate_then_prepare)
    assert {
        (row.user_text, row.assistant_text): row.copies for row in rows
    } == expected_counts
    assert all(row.in_train + row.in_valid == row.copies for row in rows)
    assert sum(row.in_train for row in rows) == _train_size(expected_counts.total())


def test_every_usable_folder_is_shuffled_and_split(rows_of, folder):
    rows = rows_of(datasets.prepare_training_data)
    expected = sql_rows(
        folder,
        f"from {FOLDER_TEXTS} where user_text is not null and assistant_text is not null",
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (r.row_id, r.data_dir, r.system_text, r.user_text, r.assistant_text)
        for r in expected
    )
    for records in group_rows(rows, "data_dir").values():
        train_size = _train_size(len(records))
        splits = (
            ["both"]
            if len(records) == 1
            else ["train"] * train_size + ["valid"] * (len(records) - train_size)
        )
        assert sorted(row[5:] for row in records) == [
            (train_size, seq, split) for seq, split in enumerate(splits, 1)
        ]


def test_train_valid_split_has_exact_sizes_and_random_order(rows_of, folder):
    stored_ids = sorted(
        pair.stored_id for pair in read_table_rows(folder, "stored_pairs")
    )
    train_size = _train_size(len(stored_ids))
    rows = sort_rows(rows_of(datasets.train_valid_split))
    split_sizes = {"train": train_size, "valid": len(stored_ids) - train_size}
    assert [row[:2] for row in rows] == [
        (split, i + 1) for split, size in split_sizes.items() for i in range(size)
    ]
    shuffled_ids = [row[2] for row in rows]
    assert sorted(shuffled_ids) == stored_ids
    assert (
        0.35
        < sum(a < b for a, b in zip(shuffled_ids, shuffled_ids[1:])) / len(shuffled_ids)
        < 0.65
    )


def test_split_without_validation_puts_all_pairs_in_both_files_in_same_order(
    rows_of, folder
):
    pairs_by_id = {
        pair.stored_id: pair for pair in read_table_rows(folder, "stored_pairs")
    }
    lines_by_split = group_rows(
        sorted(rows_of(datasets.split_without_validation)), "split"
    )
    assert [row[1:] for row in lines_by_split["train"]] == [
        row[1:] for row in lines_by_split["valid"]
    ]
    assert [row.stored_id for row in lines_by_split["train"]] == sorted(pairs_by_id)
    assert sorted(row.line_no for row in lines_by_split["train"]) == list(
        range(1, len(pairs_by_id) + 1)
    )
    for row in lines_by_split["train"]:
        pair = pairs_by_id[row.stored_id]
        messages = [
            {"role": "user", "content": pair.instruction},
            {"role": "assistant", "content": pair.output},
        ]
        assert json.loads(row.json_line) == {"messages": messages}
        assert not {"\r", "\n"} & set(row.json_line)
        assert (row.user_text, row.assistant_text) == (pair.instruction, pair.output)
