"""DuckDB SQL equivalents of the final tables of :mod:`pairmill.queries.streams`, where expressible in SQL."""

from pairmill.queries.common_sql import SCORED_PAIRS, score_pairs_sql
from pairmill.queries.generation_sql import GENERATE_LINE_BY_LINE
from pairmill.queries.teachers_sql import TEACHER_CALL_OUTCOMES, ZIP_BATCH_REPLIES
from pairmill.queries.training_sql import TRAINING_METRIC_LOG

STREAM_GENERATE_DATASET = GENERATE_LINE_BY_LINE

STREAM_CURATE_BATCHES = f"""
select batch_id, place, instruction, output, source_seed, teacher_model
from {score_pairs_sql(f"({ZIP_BATCH_REPLIES})")} where verdict = 'kept'
qualify place = min(place) over (partition by batch_id, output_key)"""

STREAM_CURATE_PAIRS = f"""
select pair_id, instruction, output, count(*) over (partition by output_key) as copies
from {SCORED_PAIRS} where verdict = 'kept'
qualify pair_id = min(pair_id) over (partition by output_key)"""

STREAM_QUALITY_FUNNEL = f"""
select generated_at::date as generated_date, hour(generated_at)::int as hour_of_day,
    coalesce(teacher_model, '') as teacher_model, verdict, count(*) as pairs, sum(output_words)::bigint as output_words
from {SCORED_PAIRS} group by all"""

STREAM_SEED_PROGRESS = f"""
select source_seed, count(*) as pairs, count(*) filter (verdict = 'kept') as kept_pairs,
    bool_or(verdict = 'kept') as done,
    min(pair_id) filter (verdict = 'kept') as first_kept_id,
    first(verdict order by generated_at desc, pair_id desc) as last_verdict
from {SCORED_PAIRS} where source_seed <> '' group by all"""

STREAM_BATCH_STATES = f"""
select batch_id, count(*) as requests, count(*) filter (outcome = 'answered') as answered,
    sum(wait_seconds)::bigint as wait_seconds,
    case when bool_or(outcome = 'failed') then 'failed' when bool_or(outcome = 'unfinished') then 'open'
        else 'settled' end as batch_state
from ({TEACHER_CALL_OUTCOMES}) group by all"""

STREAM_TRAINING_PROGRESS = f"""
select run_id, metric, count(*) as points, max(step) as last_step,
    first(metric_value order by step desc, report_id desc) as latest_value
from ({TRAINING_METRIC_LOG}) group by all"""
