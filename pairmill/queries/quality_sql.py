"""DuckDB SQL equivalents of the :mod:`pairmill.queries.quality` queries."""

from pairmill.queries.common_sql import (
    EXPERIMENT_VERDICT,
    SCORED_PAIRS,
    ESCAPED_REFUSAL_PATTERNS,
    score_pairs_sql,
    refuses,
    verdict,
)

QUALITY_VERDICTS = (
    f"select pair_id, output_words, instruction_words, verdict from {SCORED_PAIRS}"
)

QUALITY_KEPT = f"""
select pair_id, instruction, output, coalesce(source_seed, '') as source_seed,
    coalesce(teacher_model, '') as teacher_model
from {SCORED_PAIRS} where verdict = 'kept'"""

QUALITY_RULE_FLAGS = f"""
select pair_id, output_words = 0 as is_empty, output_words < 40 as short_output, output_words > 600 as long_output,
    instruction_words < 2 as short_instruction, instruction_words > 200 as long_instruction, refuses as refusal,
    is_empty::int + short_output::int + long_output::int + short_instruction::int + long_instruction::int
        + refusal::int as rules_failed
from {SCORED_PAIRS}"""

REFUSAL_MATCHES = f"""
with patterns(pattern_no, pattern) as (
    values {", ".join(f"({pattern_no}, '(?i){pattern}')" for pattern_no, pattern in enumerate(ESCAPED_REFUSAL_PATTERNS, 1))})
select distinct pair_id, pattern_no, regexp_extract(output, pattern) as matched_text,
    strpos(output, matched_text)::int as match_start,
    regexp_matches(
        substring(' ' || output, match_start, 1) || substring(output, match_start + length(matched_text), 1), '[A-Za-z]'
    ) as inside_word
from raw_pairs join patterns on regexp_matches(output, pattern)"""

QUALITY_FUNNEL = f"""
with stages(verdict, stage_no) as (
    values ('empty', 1), ('short_output', 2), ('long_output', 3), ('short_instruction', 4), ('long_instruction', 5),
        ('refusal', 6), ('kept', 7)),
counted as (select verdict, stage_no, count(pair_id) as pairs from stages left join {SCORED_PAIRS} using (verdict)
    group by all)
select verdict, stage_no, pairs, pairs / nullif(sum(pairs) over (), 0) as pair_share,
    (sum(pairs) over () - sum(if(verdict = 'kept', 0, pairs)) over (order by stage_no))::bigint as remaining
from counted"""

QUALITY_FUNNEL_BY_BATCH = f"""
select batch_id, count(*) as pairs,
    count(*) filter (verdict = 'empty') as empty_output,
    count(*) filter (verdict = 'short_output') as short_output,
    count(*) filter (verdict = 'long_output') as long_output,
    count(*) filter (verdict = 'short_instruction') as short_instruction,
    count(*) filter (verdict = 'long_instruction') as long_instruction,
    count(*) filter (verdict = 'refusal') as refusal,
    count(*) filter (verdict = 'kept') - count(distinct output_key) filter (verdict = 'kept') as duplicates,
    count(distinct output_key) filter (verdict = 'kept') as survivors
from {SCORED_PAIRS} group by batch_id"""

QUALITY_BY_EXPERIMENT = f"""
select pair_id, experiment_id, {EXPERIMENT_VERDICT} as verdict, {EXPERIMENT_VERDICT} <> p.verdict as differs
from {SCORED_PAIRS} p left join experiments using (experiment_id)"""

LENGTH_BOUND_SWEEP = f"""
with grid as (select min_words, unnest([150, 300, 600, 1200]) as max_words
    from (select unnest([10, 20, 40, 60, 80]) as min_words)),
pairs as materialized {SCORED_PAIRS}
select min_words, max_words, count(pair_id) as kept_pairs, count(distinct output_key) as different_outputs,
    count(distinct nullif(source_seed, '')) as seeds_covered
from grid left join pairs on {verdict("min_words", "max_words")} = 'kept'
group by all"""

TEACHER_YIELD = f"""
select coalesce(teacher_model, '') as teacher_model, count(*) as pairs,
    count(*) filter (verdict = 'empty') as empty_outputs,
    count(*) filter (verdict = 'refusal') as refusals,
    count(*) filter (verdict = 'kept') as kept,
    count(distinct output_key) filter (verdict = 'kept') as different_outputs,
    different_outputs / pairs as yield_rate,
    avg(output_words) filter (verdict = 'kept') as mean_kept_words
from {SCORED_PAIRS} group by 1"""

STUCK_SEEDS = f"""
with pairs as materialized (select * from {SCORED_PAIRS} anti join stored_pairs using (source_seed)
    where source_seed <> ''),
main as (
    select source_seed, verdict as main_verdict, count(*) as main_verdict_pairs from pairs group by 1, 2
    qualify row_number() over (partition by source_seed order by count(*) desc, verdict) = 1)
select source_seed, count(*) as pairs, count(distinct batch_id) as batches, main_verdict, main_verdict_pairs,
    max(generated_at)::date as last_tried
from pairs join main using (source_seed)
group by all having not bool_or(verdict = 'kept')"""

FREQUENT_OUTPUTS_APPROX = f"""
select output_key, count(*) as occurrences, {refuses("output_key")} as is_refusal
from {score_pairs_sql("raw_pairs")} where output_words > 0
group by output_key qualify count(*) > 0.002::double * sum(count(*)) over ()"""
