"""DuckDB SQL equivalents of the :mod:`pairmill.queries.planning` queries that use no random sampling."""

from pairmill.queries.common_sql import RESOLVED_EXPERIMENTS, strip_sql
from pairmill.queries.seeds_sql import EXPERIMENT_SEED_LISTS, PENDING_SEEDS


def _last_json_value_sql(key: str) -> str:
    """Build SQL to extract the JSON value for the last occurrence of a top-level key in ``document``."""
    return f"list_reverse(json_extract(document, '$.*'))[list_position(list_reverse(json_keys(document)), '{key}')]"


def _is_nonblank_string_sql(value: str) -> str:
    return f"(json_type({value}) = 'VARCHAR' and {strip_sql(f"json_extract_string({value}, '$')")} <> '')"


EXAMPLE_LINE_VERDICTS = f"""
with lines as (select *, {strip_sql("line_text")} as line from example_lines),
parsed as (
    select *, try_cast(line as json) as document, {_last_json_value_sql("instruction")} as question,
        {_last_json_value_sql("output")} as answer
    from lines where line <> '')
select line_id, file_path, line_no,
    case when not json_valid(line) then 'bad_json'
        when not list_has_all(json_keys(document), ['instruction', 'output']) then 'missing_key'
        when {_is_nonblank_string_sql("question")} is not true then 'bad_instruction'
        when {_is_nonblank_string_sql("answer")} is not true then 'bad_output'
        else 'valid' end as verdict,
    if(verdict = 'valid', json_extract_string(question, '$'), null) as instruction,
    if(verdict = 'valid', json_extract_string(answer, '$'), null) as output
from parsed"""

EXAMPLE_FILE_CHECK = f"""
with paths as (select file_path from example_lines union select examples_file from experiments
    where examples_file <> ''),
counted as (
    select file_path, count(*) filter (verdict = 'valid') as examples, count(*) filter (verdict <> 'valid') as faults,
        min(line_no) filter (verdict <> 'valid') as first_fault_line,
        arg_min(verdict, line_no) filter (verdict <> 'valid') as first_fault
    from paths left join ({EXAMPLE_LINE_VERDICTS}) using (file_path) group by all)
select file_path,
    case when file_path not in (select file_path from example_lines) then 'missing' when faults > 0 then 'invalid'
        when examples = 0 then 'empty' else 'ok' end as status,
    examples, faults, first_fault_line, first_fault
from counted"""

EXPERIMENT_RUN_PLAN = f"""
with sized as (
    select e.*, coalesce(listed.lines, 0) as seeds, coalesce(open.lines, 0) as pending,
        (select count(distinct source_seed) from stored_pairs s where s.output_file = e.output_file) as stored_seeds
    from {RESOLVED_EXPERIMENTS} e
    left join (select experiment_id, count(*) as lines from ({EXPERIMENT_SEED_LISTS}) group by all) listed
        using (experiment_id)
    left join (select experiment_id, count(*) as lines from ({PENDING_SEEDS}) group by all) open using (experiment_id))
select experiment_id,
    case when dedup_strategy not in ('none', 'exact', 'semantic') or batch_size < 1 then 'bad_config'
        when examples_file <> ''
            and examples_file not in (select file_path from ({EXAMPLE_FILE_CHECK}) where status = 'ok')
            then 'bad_examples'
        when seeds = 0 then 'no_seeds' when pending = 0 then 'all_done' else 'ready' end as status,
    seeds, if(resume, stored_seeds, 0) as done_seeds, pending, pending * samples_per_seed as requests,
    if(batch_size >= 1, ceil(requests / batch_size), null)::bigint as batches
from sized"""

PLAIN_REQUESTS = f"""(
    select *, row_number() over (partition by experiment_id order by seq, sample_no) as request_no,
        ceil(request_no / batch_size)::bigint as batch_no
    from (
        select *, unnest(range(1, samples_per_seed + 1)) as sample_no
        from ({PENDING_SEEDS}) join {RESOLVED_EXPERIMENTS} using (experiment_id)
        where experiment_id in (select experiment_id from ({EXPERIMENT_RUN_PLAN}) where status = 'ready')))"""

REQUEST_BATCHES = f"""
select experiment_id, batch_no, min(request_no) as first_request_no, count(*)::int as requests,
    arg_min(seed, request_no) as first_seed, arg_max(seed, request_no) as last_seed,
    coalesce(max(seq) = lead(min(seq)) over (partition by experiment_id order by batch_no), false) as splits_seed
from {PLAIN_REQUESTS} group by experiment_id, batch_no"""
