"""DuckDB SQL equivalents of the :mod:`pairmill.queries.generation` queries that use no random sampling."""

from pairmill.queries.common_sql import (
    NEAR_DUPLICATE_STEPS,
    EXPERIMENT_VERDICT,
    USABLE_VECTORS,
    score_pairs_sql,
)
from pairmill.queries.planning_sql import PLAIN_REQUESTS
from pairmill.queries.seeds_sql import SEED_PROMPTS

_REPLAY_OUTPUTS = """(
    select pair_id, source_seed as seed, output,
        row_number() over (partition by source_seed order by pair_id) as sample_no
    from (select distinct * from raw_pairs))"""

_PENDING = (
    f"(select * from ({SEED_PROMPTS}) anti join stored_pairs on seed = source_seed)"
)


def _answered_requests_sql(seeds_sql: str) -> str:
    """Build SQL for one run's requests and answers over ``seeds_sql``, with the total batch count in ``batches``."""
    return f"""(
        select *, seed as instruction, row_number() over (order by seq, sample_no) as request_no,
            (request_no + 7) // 8 as batch_no, (count(*) over () + 7) // 8 as batches
        from (select *, unnest([1, 2, 3]) as sample_no from {seeds_sql}) left join {_REPLAY_OUTPUTS} using (seed, sample_no))"""


def _run(seeds_sql: str) -> str:
    """Build SQL for the pairs stored by one run over ``seeds_sql``."""
    return f"""(
        select * from {score_pairs_sql(_answered_requests_sql(seeds_sql))} where verdict = 'kept'
        qualify request_no = min(request_no) over (partition by batch_no, output_key))"""


GENERATE_DATASET = f"""
select line_id, sample_no, batch_no, instruction, output, seed as source_seed, 'replay' as teacher_model
from {_run(_PENDING)}"""

# Same as GENERATE_DATASET, but each seed line's three samples form one batch.
GENERATE_LINE_BY_LINE = f"""
select line_id, sample_no, instruction, output, seed as source_seed, 'replay' as teacher_model
from {score_pairs_sql(_answered_requests_sql(_PENDING))} where verdict = 'kept'
qualify sample_no = min(sample_no) over (partition by line_id, output_key)"""

_REJECTION_REASONS = (
    "short_output",
    "long_output",
    "short_instruction",
    "long_instruction",
    "refusal",
)

GENERATION_BATCH_LOG = f"""
with fates as (
    select *, if(verdict = 'kept' and request_no > min(request_no) over copies, 'duplicate', verdict) as fate
    from {score_pairs_sql(_answered_requests_sql(_PENDING))}
    window copies as (partition by batch_no, verdict, output_key))
select batch_no, count(*) as requests, count(*) filter (fate = 'empty') as empty_output,
    {", ".join(f"count(*) filter (fate = '{reason}') as {reason}" for reason in _REJECTION_REASONS)},
    count(*) filter (fate = 'duplicate') as duplicates, count(*) filter (fate = 'kept') as survivors,
    coalesce(sum(length(output)) filter (fate = 'kept'), 0)::bigint as stored_chars
from fates group by batch_no"""

GENERATE_DATASET_RESTART = f"""
with first_run as materialized (select *, 1 as run_no from {_run(_PENDING)} where batch_no <= batches // 2),
remaining as (select * from {_PENDING} anti join first_run using (seed))
select line_id, sample_no, run_no, batch_no, seed as source_seed, output
from (select * from first_run union all select *, 2 from {_run("remaining")})"""

_ANSWERED_REQUESTS = f"(select *, seed as instruction from {PLAIN_REQUESTS} left join {_REPLAY_OUTPUTS} using (seed, sample_no))"

GENERATE_EXPERIMENTS = f"""
with recursive different as materialized (
    select * from {score_pairs_sql(_ANSWERED_REQUESTS)} where {EXPERIMENT_VERDICT} = 'kept'
    qualify dedup_strategy = 'none' or request_no = min(request_no)
        over (partition by experiment_id, batch_no, output_key)),
points as materialized (
    select [experiment_id, batch_no] as scope, request_no as id, semantic_threshold as threshold, vector
    from different join {USABLE_VECTORS} using (pair_id) where dedup_strategy = 'semantic'),
{NEAR_DUPLICATE_STEPS}
select experiment_id, request_no, batch_no, output_file, teacher_model, seed as source_seed, output
from different anti join near on scope = [experiment_id, batch_no] and id = request_no"""
