"""DuckDB SQL equivalents of :mod:`pairmill.queries.teachers`."""

from pairmill.queries.common_sql import score_pairs_sql, words

TEACHER_BATCH_GENERATE = f"""
select pair_id, batch_id, instruction,
    concat(row_number() over (partition by batch_id order by pair_id), '/', count(*) over (partition by batch_id), ': ',
        array_to_string(list_reverse({words("instruction")}), ' ')) as output,
    source_seed, 'stand-in' as teacher_model
from (select distinct * from raw_pairs)"""

TEACHER_BATCH_FAILURES = f"""
select pair_id, batch_id, batch_failed, if(batch_failed or word_count < 2, '', output) as output
from (
    select *, len({words("instruction")}) as word_count,
        bool_or(word_count > 200) over (partition by batch_id) as batch_failed
    from ({TEACHER_BATCH_GENERATE}))"""

ZIP_BATCH_REPLIES = """
select batch_id, place::int as place, coalesce(requests[place].instruction, '') as instruction,
    coalesce(if(error_text is null, outputs[place], ''), '') as output,
    coalesce(requests[place].source_seed, '') as source_seed, coalesce(teacher_model, '') as teacher_model
from (select *, generate_subscripts(requests, 1) as place from (select distinct * from teacher_batches))
where error_text is not null or place <= len(outputs)"""

_RESOLVED_REQUESTS = """(
    with numbered as (
        select *, row_number() over (partition by request_id order by attempt) as try_no,
            json_extract(try_cast(response_body as json), '$.choices[0].message') as message
        from (select distinct * from teacher_calls)),
    counted as (
        select * from numbered
        qualify try_no <= least(3, min(try_no) filter (http_status = 200) over (partition by request_id))),
    totals as (
        select request_id, count(*)::int as attempts,
            sum(case when http_status = 200 then 0 when http_status = 429 then [1, 2, 4][try_no]
                else [1, 1, 0][try_no] end)::int as wait_seconds
        from counted group by all)
    select totals.*, opening.batch_id, opening.experiment_id, opening.instruction, opening.source_seed,
        opening.called_at,
        case when closing.http_status = 200 then if(json_type(closing.message) = 'OBJECT', 'answered', 'failed')
            when attempts < 3 then 'unfinished' when closing.http_status = 429 then 'rate_limited'
                else 'failed' end as outcome,
        if(outcome = 'answered' and json_type(closing.message, '$.content') = 'VARCHAR',
            json_extract_string(closing.message, '$.content'), '') as output
    from totals
    join counted opening on opening.request_id = totals.request_id and opening.try_no = 1
    join counted closing on closing.request_id = totals.request_id and closing.try_no = attempts)"""

TEACHER_CALL_OUTCOMES = f"select request_id, batch_id, experiment_id, attempts, outcome, output, wait_seconds from {_RESOLVED_REQUESTS}"

TEACHER_RETRY_REPORT = f"""
select experiment_id, called_at::date as call_date, count(*) as requests,
    count(*) filter (outcome = 'answered') as answered, count(*) filter (outcome = 'rate_limited') as rate_limited,
    count(*) filter (outcome = 'failed') as failed, count(*) filter (outcome = 'unfinished') as unfinished,
    count(*) filter (attempts > 1) as retried, sum(attempts)::bigint as attempts,
    sum(wait_seconds)::bigint as wait_seconds
from {_RESOLVED_REQUESTS} group by all"""

FAILED_BATCH_LOSSES = f"""
select batch_id, min(request_id) filter (outcome = 'failed') as first_failed_request, count(*) as requests,
    count(*) filter (outcome = 'answered') as answers_lost, count(*) filter (verdict = 'kept') as good_answers_lost,
    sum(if(verdict = 'kept', output_words, 0))::bigint as words_lost
from {score_pairs_sql(_RESOLVED_REQUESTS)} group by batch_id having bool_or(outcome = 'failed')"""

CURATE_API_REPLIES = f"""
select request_id, batch_id, instruction, output, coalesce(source_seed, '') as source_seed,
    coalesce(teacher_model, '') as teacher_model
from (select * from {score_pairs_sql(_RESOLVED_REQUESTS)}
    qualify not bool_or(outcome in ('failed', 'unfinished')) over (partition by batch_id))
left join experiments using (experiment_id)
where verdict = 'kept'
qualify request_id = min(request_id) over (partition by batch_id, output_key)"""
