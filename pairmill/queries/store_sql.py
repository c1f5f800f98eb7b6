"""DuckDB SQL equivalents of :mod:`pairmill.queries.store`."""

from pairmill.queries.common_sql import SCORED_PAIRS, score_pairs_sql
from pairmill.queries.datasets_sql import FOLDER_TEXTS
from pairmill.queries.streams_sql import STREAM_CURATE_BATCHES

_CANDIDATES = f"""(
    select p.*, coalesce(output_file, 'generated.parquet') as output_file
    from {SCORED_PAIRS} p left join experiments using (experiment_id) where verdict = 'kept')"""

STORE_APPEND_BATCHES = f"""
with store as (
    select output_file, output, batch_id from {_CANDIDATES}
    qualify pair_id = min(pair_id) over (partition by batch_id, output_key)
    union all select output_file, output, null from stored_pairs)
select output_file, count(*) - count(batch_id) as earlier_rows, count(batch_id) as appended_rows,
    count(distinct batch_id) as appended_batches, sum(length(output))::bigint as output_chars
from store group by all"""

STORE_MERGE_NEW_OUTPUTS = f"""
select pair_id, output_file, instruction, output, coalesce(source_seed, '') as source_seed,
    coalesce(teacher_model, '') as teacher_model
from {_CANDIDATES} anti join {score_pairs_sql("stored_pairs")} using (output_file, output_key)
qualify pair_id = min(pair_id) over (partition by output_file, output_key)"""

STORE_IMPORT_FOLDERS = f"""
with merged as ({STORE_MERGE_NEW_OUTPUTS}),
held as (from stored_pairs union all by name from merged),
offered as (
    select row_id as pair_id, 'generated.parquet' as output_file, system_text as system, user_text as instruction,
        assistant_text as output
    from {FOLDER_TEXTS} where user_text is not null and assistant_text is not null),
imported as (
    from {score_pairs_sql("offered")} anti join {score_pairs_sql("held")} using (output_file, output_key)
    where verdict = 'kept' qualify pair_id = min(pair_id) over (partition by output_key))
select 'answer-log' as run_id, pair_id, output_file, null as system, instruction, output from merged
union all select 'data-folders', pair_id, output_file, system, instruction, output from imported"""

STORE_RECURATE = f"""
with fates as (
    select *, if(verdict = 'kept' and stored_id > min(stored_id) over copies, 'exact_duplicate', verdict) as fate
    from {score_pairs_sql("stored_pairs")}
    window copies as (partition by output_file, verdict, output_key))
select stored_id, output_file, fate,
    coalesce(source_seed, '') <> '' and not bool_or(fate = 'kept')
        over (partition by output_file, source_seed) as reopens_seed
from fates"""

STORE_EXPORT = f"""
with store as (
    select *, 0 as step from stored_pairs
    union all by name
    select pairs.*, coalesce(output_file, 'generated.parquet') as output_file, 1 as step
    from ({STREAM_CURATE_BATCHES}) pairs
    join (select distinct batch_id, experiment_id from teacher_batches) using (batch_id)
    left join experiments using (experiment_id))
select output_file, row_number() over (partition by output_file order by step, stored_id, batch_id, place) as row_no,
    instruction, output, source_seed, teacher_model
from store"""
