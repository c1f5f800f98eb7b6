"""DuckDB SQL equivalents of :mod:`pairmill.queries.training`."""

from pairmill.queries.datasets_sql import DATASET_COLUMN_ROLES, FOLDER_TEXTS

TRAINING_RUN_SETTINGS = """
with runs as (
    select r.run_id, r.adapter_path, r.started_at,
        coalesce(nullif(r.student_model, ''), e.student_model, 'base-student') as student_model,
        if(e.experiment_id is null, '', coalesce(e.experiment_name, 'unnamed')) as name,
        coalesce(r.iters, e.iters, if(e.experiment_id is null, 100, 200)) as iters,
        coalesce(r.student_batch_size, e.student_batch_size, 4) as student_batch_size,
        coalesce(r.num_layers, e.num_layers, 16) as num_layers,
        coalesce(r.learning_rate, e.learning_rate, 0.00001) as learning_rate,
        coalesce(r.valid_split, e.valid_split, 0.1) as valid_split
    from train_runs r left join experiments e on e.experiment_id = r.experiment_id)
select run_id, student_model,
    coalesce(adapter_path, 'adapters/' || if(name = '', string_split(student_model, '/')[-1], name)
        || strftime(started_at, '_%Y%m%d_%H%M%S')) as adapter_path,
    iters, student_batch_size, num_layers, learning_rate, valid_split
from runs"""

TRAINING_SPLIT_SIZES = f"""
with counts as (select data_dir, count(user_text || assistant_text) as record_count from {FOLDER_TEXTS} group by all),
runs as (
    select *, valid_split > 0 and not isnan(valid_split) and record_count > 1 as is_split
    from (select run_id, coalesce(data_dir, 'data') as data_dir from train_runs)
    join ({TRAINING_RUN_SETTINGS}) using (run_id)
    left join ({DATASET_COLUMN_ROLES}) using (data_dir)
    left join counts using (data_dir))
select run_id, coalesce(status, 'no_files') as status, record_count,
    if(is_split, greatest(1, floor(record_count * (1 - valid_split))), record_count)::bigint as train_records,
    if(is_split, record_count - train_records, record_count) as valid_records,
    if(train_records is null, null, least(student_batch_size, train_records))::int as effective_batch_size
from runs"""

TRAINING_METRIC_LOG = """
with reports as (select distinct *, coalesce(iteration, 0) as step from train_reports)
select report_id, 'val_loss' as metric, run_id, step, coalesce(val_loss, 0) as metric_value from reports
where kind = 'val'
union all
select * from (
    select report_id,
        unnest(['train_loss', 'learning_rate', 'tokens_per_second', 'iterations_per_second', 'trained_tokens',
            'peak_memory_gb']),
        run_id, step,
        unnest([coalesce(train_loss, 0), learning_rate, tokens_per_second, iterations_per_second, trained_tokens,
            peak_memory])
            as metric_value
    from reports where kind = 'train')
where metric_value is not null"""

TRAINING_RUN_SUMMARY = """
with reports as (select distinct * from train_reports where iteration is not null),
losses as (
    select run_id, count(*) as counted, min(val_loss) as best_val_loss,
        first(iteration order by val_loss, iteration) as best_step,
        first(val_loss order by iteration desc, report_id desc) as last_val_loss
    from reports where kind = 'val' and isfinite(val_loss) group by all)
select run_id, experiment_id, last_step, coalesce(counted, 0) as validations, best_val_loss, best_step, last_val_loss,
    if(counted is null, null,
        rank() over (partition by experiment_id order by best_val_loss nulls last))::int as loss_rank
from train_runs
left join (select run_id, max(iteration) as last_step from reports group by all) using (run_id)
left join losses using (run_id)"""
