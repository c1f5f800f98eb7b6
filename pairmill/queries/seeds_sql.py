"""DuckDB SQL equivalents of the :mod:`pairmill.queries.seeds` queries."""

from pairmill.queries.common_sql import SEEDS, RESOLVED_EXPERIMENTS

SEED_PROMPTS = f"""
select line_id, file_path, line_no, row_number() over (order by file_path, line_no, line_id) as seq, seed
from {SEEDS}"""

EXPERIMENT_SEED_LISTS = f"""
select experiment_id, row_number() over (partition by experiment_id order by place, line_no, line_id) as seq, line_id,
    seed
from (select experiment_id, unnest(seed_files) as file_path, generate_subscripts(seed_files, 1) as place
    from {RESOLVED_EXPERIMENTS})
join {SEEDS} using (file_path)"""

PENDING_SEEDS = f"""
select experiment_id, row_number() over (partition by experiment_id order by listed.seq) as seq, line_id, seed
from ({EXPERIMENT_SEED_LISTS}) listed join {RESOLVED_EXPERIMENTS} e using (experiment_id)
where not (resume and exists (select 1 from stored_pairs s
    where s.output_file = e.output_file and s.source_seed = seed))"""

REPEATED_SEEDS = f"""
select seed, count(*) as occurrences, count(distinct file_path) as file_count, arg_min(file_path, seq) as first_file,
    arg_min(line_no, seq) as first_line_no, 3 * (count(*) - 1) as extra_requests
from ({SEED_PROMPTS}) group by seed having count(*) > 1"""

STORE_DONE_SEEDS = """
select output_file, source_seed, count(*) as pairs, count(distinct nullif(teacher_model, '')) as teachers
from stored_pairs where source_seed is not null group by all"""

SEED_COVERAGE = f"""
with listed as (
    select experiment_id, seed, sum(samples_per_seed)::bigint as samples
    from ({EXPERIMENT_SEED_LISTS}) join {RESOLVED_EXPERIMENTS} using (experiment_id) group by all),
held as (
    select experiment_id, source_seed as seed, count(*) as pairs
    from stored_pairs join {RESOLVED_EXPERIMENTS} using (output_file) where source_seed <> '' group by all)
select experiment_id, seed, coalesce(samples, 0) as wanted, coalesce(pairs, 0) as stored_rows,
    case when samples is null then 'unlisted' when pairs is null then 'missing' when pairs < samples then 'partial'
        else 'complete' end as coverage
from listed full join held using (experiment_id, seed)"""

EXPAND_PLAIN = f"""
select line_id, unnest([1, 2, 3]) as sample_no, seed as source_seed, 1 as template_no, seed as instruction
from {SEEDS}"""
