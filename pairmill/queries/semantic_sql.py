"""Brute-force DuckDB SQL equivalents of :mod:`pairmill.queries.semantic`, for small tables only."""

from pairmill.queries.common_sql import (
    NEAR_DUPLICATE_STEPS,
    EXPERIMENT_VERDICT,
    SCORED_PAIRS,
    USABLE_VECTORS,
)

_DISTINCT_OUTPUT_IDS = (
    f"(select min(pair_id) as pair_id from {SCORED_PAIRS} group by output_key)"
)

SIMILAR_PAIRS = f"""
with points as materialized (select * from {_DISTINCT_OUTPUT_IDS} join {USABLE_VECTORS} using (pair_id))
select a.pair_id as first_id, b.pair_id as second_id, list_cosine_similarity(a.vector, b.vector) as cosine
from points a join points b on a.pair_id < b.pair_id
where cosine > 0.92::double"""

DEDUP_SEMANTIC = f"""
with recursive firsts as materialized {_DISTINCT_OUTPUT_IDS},
points as materialized (
    select 0 as scope, pair_id as id, 0.92::double as threshold, vector
    from firsts join {USABLE_VECTORS} using (pair_id)),
{NEAR_DUPLICATE_STEPS}
select pair_id, duplicate_of is null as kept, duplicate_of from firsts left join near on id = pair_id"""

SEMANTIC_THRESHOLD_SWEEP = f"""
with recursive trials as materialized (select pair_id, unnest([85, 88, 92, 95, 98]) as scope from {_DISTINCT_OUTPUT_IDS}),
points as materialized (
    select scope, pair_id as id, scope / 100 as threshold, vector from trials join {USABLE_VECTORS} using (pair_id)),
{NEAR_DUPLICATE_STEPS}
select threshold_pct, links, outputs - removed as kept, removed
from (
    select threshold_pct,
        (select count(*) from links where scope = threshold_pct) as links,
        (select count(*) from trials where scope = threshold_pct) as outputs,
        (select count(*) from near where scope = threshold_pct) as removed
    from (select unnest([85, 88, 92, 95, 98]) as threshold_pct))"""


def _curation_status_ctes(pairs_sql: str) -> str:
    """Build CTEs ending in ``fates`` from scored pairs with ``scope``, ``strategy`` and ``threshold`` columns."""
    return f"""
    with recursive marked as materialized (
        select *, if(verdict = 'kept' and strategy <> 'none', nullif(min(pair_id) over copies, pair_id),
            null) as copy_of
        from ({pairs_sql})
        window copies as (partition by scope, verdict, output_key)),
    points as materialized (
        select scope, pair_id as id, threshold, vector from marked join {USABLE_VECTORS} using (pair_id)
        where verdict = 'kept' and copy_of is null and strategy = 'semantic'),
    {NEAR_DUPLICATE_STEPS},
    fates as (
        select marked.*, coalesce(copy_of, near.duplicate_of) as duplicate_of,
            case when copy_of is not null then 'exact_duplicate' when id is not null then 'near_duplicate'
                else verdict end as fate
        from marked left join near on id = pair_id)"""


_SEMANTIC_SETTINGS = "'semantic' as strategy, 0.92::double as threshold"

DEDUP_SEMANTIC_PER_BATCH = f"""
{_curation_status_ctes(f"select * replace ('kept' as verdict), batch_id as scope, {_SEMANTIC_SETTINGS} from {SCORED_PAIRS}")}
select pair_id, batch_id, fate, duplicate_of from fates"""

CURATE_PAIRS_SEMANTIC = f"""
{_curation_status_ctes(f"select *, 0 as scope, {_SEMANTIC_SETTINGS} from {SCORED_PAIRS}")}
select pair_id, fate, duplicate_of from fates"""

_CONFIGURED_PAIRS = f"""
    select pair_id, experiment_id, output_key, {EXPERIMENT_VERDICT} as verdict, [experiment_id, batch_id] as scope,
        coalesce(dedup_strategy, 'exact') as strategy, coalesce(semantic_threshold, 0.92) as threshold
    from {SCORED_PAIRS} left join experiments using (experiment_id)"""

CURATE_BY_EXPERIMENT = f"""
{_curation_status_ctes(_CONFIGURED_PAIRS)}
select pair_id, experiment_id, if(strategy in ('none', 'exact', 'semantic'), fate, 'bad_config') as fate from fates"""

DEDUP_SEMANTIC_INCREMENTAL = f"""
with recursive ordered as materialized (
    select *, nullif(min(id) over (partition by output_key), id) as copy_of
    from (
        select pair_id, output_key, generated_at >= timestamp '2025-03-22' as is_new,
            row_number() over (order by is_new, pair_id) as id
        from {SCORED_PAIRS})),
points as materialized (
    select 0 as scope, id, 0.92::double as threshold, vector
    from ordered join {USABLE_VECTORS} using (pair_id) where copy_of is null),
{NEAR_DUPLICATE_STEPS}
select pair.pair_id,
    case when pair.copy_of is not null then 'exact_duplicate' when original.is_new then 'near_new'
        when not original.is_new then 'near_old' else 'kept' end as fate,
    original.pair_id as duplicate_of
from ordered pair
left join near on near.id = pair.id
left join ordered original on original.id = coalesce(pair.copy_of, near.duplicate_of)
where pair.is_new"""
