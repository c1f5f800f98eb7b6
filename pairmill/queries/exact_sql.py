"""DuckDB SQL equivalents of the :mod:`pairmill.queries.exact` queries."""

from pairmill.queries.common_sql import SCORED_PAIRS

CURATE_PAIRS = f"""
select pair_id, instruction as user_text, output as assistant_text, coalesce(source_seed, '') as source_seed,
    coalesce(teacher_model, '') as teacher_model
from {SCORED_PAIRS} where verdict = 'kept'
qualify pair_id = min(pair_id) over (partition by output_key)"""

DEDUP_EXACT = f"""
select pair_id, instruction, coalesce(output, '') as output, count(*) over (partition by output_key) as copies
from {SCORED_PAIRS}
qualify pair_id = min(pair_id) over (partition by output_key)"""

DEDUP_EXACT_PER_BATCH = f"""
select pair_id, batch_id, pair_id = min(pair_id) over copies as kept,
    nullif(min(pair_id) over copies, pair_id) as duplicate_of
from {SCORED_PAIRS}
window copies as (partition by batch_id, output_key)"""

DEDUP_SCOPE_REPORT = f"""
with firsts as (
    select experiment_id, pair_id, [
        min(pair_id) over (partition by batch_id, output_key),
        min(pair_id) over (partition by experiment_id, output_key),
        min(pair_id) over (partition by output_key)] as first_ids
    from {SCORED_PAIRS} where verdict = 'kept')
select experiment_id, dedup_scope, count(*) as pairs_in, count(*) filter (pair_id > first_id) as removed,
    count(*) filter (pair_id = first_id) as pairs_out
from (select *, unnest(['batch', 'experiment', 'all']) as dedup_scope, unnest(first_ids) as first_id from firsts)
group by all"""
