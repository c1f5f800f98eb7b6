"""DuckDB SQL equivalents of the :mod:`pairmill.queries.datasets` queries that use no random ordering."""

_PARQUET_FILES = "(select * from dataset_files where ends_with(file_name, '.parquet') and not contains(file_name, '/'))"


def _role_column_sql(columns_sql: str, *candidates: str) -> str:
    """Build SQL to select the first candidate found in the list ``columns_sql``, using its last distinct casing."""
    distinct_columns_sql = f"list_filter({columns_sql}, lambda name, place: list_position({columns_sql}, name) = place)"
    match_exprs = (
        f"list_filter({distinct_columns_sql}, lambda name: lower(name) = '{candidate}')[-1]"
        for candidate in candidates
    )
    return f"coalesce({', '.join(match_exprs)})"


def _roles(columns_sql: str) -> str:
    return f"""
        {_role_column_sql(columns_sql, "instruction", "prompt", "input", "question", "user")} as instruction_column,
        {_role_column_sql(columns_sql, "output", "response", "completion", "answer", "assistant")} as output_column,
        {_role_column_sql(columns_sql, "system")} as system_column"""


_ROLE_TEXT_COLUMNS = """
    cells[list_position(column_names, coalesce(system_column, 'system'))] as system_text,
    cells[list_position(column_names, coalesce(instruction_column, 'instruction'))] as user_text,
    cells[list_position(column_names, coalesce(output_column, 'output'))] as assistant_text"""

DATASET_UNION = f"""
select row_id, column_name, data_dir, cells[list_position(column_names, column_name)] as cell
from dataset_rows join {_PARQUET_FILES} using (file_id)
join (select distinct data_dir, unnest(column_names) as column_name from {_PARQUET_FILES}) using (data_dir)
where column_name is not null"""

DATASET_COLUMN_ROLES = f"""
with united as (
    select data_dir, count(file_id) as file_count, flatten(list(column_names order by file_name)) as names
    from (select distinct data_dir from dataset_files) left join {_PARQUET_FILES} using (data_dir) group by all)
select *, case when file_count = 0 then 'no_files' when instruction_column is null
    or output_column is null then 'no_columns'
    else 'ok' end as status
from (select data_dir, file_count, {_roles("names")} from united)"""

_FILE_TEXTS = f"""(
    select row_id, {_ROLE_TEXT_COLUMNS}
    from dataset_rows join (select *, {_roles("column_names")} from {_PARQUET_FILES}) using (file_id))"""

FOLDER_TEXTS = f"""(
    select file_id, data_dir, row_id, {_ROLE_TEXT_COLUMNS}
    from {_PARQUET_FILES} join ({DATASET_COLUMN_ROLES}) using (data_dir) left join dataset_rows using (file_id)
    where status = 'ok')"""

DATASET_ROLE_LOSSES = f"""
select file_id, data_dir, count(row_id) as row_count, count(folder.user_text || folder.assistant_text) as usable,
    count(row_id) filter (folder.user_text is null) as null_instruction,
    count(folder.user_text) filter (folder.assistant_text is null) as null_output,
    count(own.user_text || own.assistant_text)
        filter ((folder.user_text || folder.assistant_text) is null) as recoverable
from {FOLDER_TEXTS} folder left join {_FILE_TEXTS} own using (row_id) group by all"""

CHAT_RECORDS = f"""
select row_id, (row_number() over (partition by row_id order by turn))::int as message_no, role, content
from (
    select row_id, unnest([1, 2, 3]) as turn, unnest(['system', 'user', 'assistant']) as role,
        unnest([system_text, user_text, assistant_text]) as content
    from {_FILE_TEXTS} where user_text is not null and assistant_text is not null)
where content is not null"""
