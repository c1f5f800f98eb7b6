"""DuckDB expressions and subqueries shared across the SQL queries."""

from pairmill.functions.refusals import REFUSAL_PATTERNS

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Refusal patterns escaped for use in SQL string literals.
ESCAPED_REFUSAL_PATTERNS = tuple(
    pattern.replace("'", "''") for pattern in REFUSAL_PATTERNS
)


def strip_sql(text_expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text_expr``."""
    return f"regexp_replace({text_expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def words(text_expr: str) -> str:
    """Return SQL that splits ``text_expr`` into a list of words, treating null as empty."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[^{_WHITESPACE_CHARS}]+')"


def refuses(text_expr: str) -> str:
    """Return SQL that checks whether ``text_expr`` matches a refusal pattern, treating null as empty."""
    return f"regexp_matches(coalesce({text_expr}, ''), '(?i){'|'.join(ESCAPED_REFUSAL_PATTERNS)}')"


def verdict(
    min_output: str = "40",
    max_output: str = "600",
    min_instruction: str = "2",
    max_instruction: str = "200",
    filter_refusals: str = "true",
) -> str:
    """Return a CASE expression that derives a pair's quality verdict from its word counts and refusal flag."""
    return f"""case
        when output_words = 0 then 'empty'
        when output_words < {min_output} then 'short_output'
        when output_words > {max_output} then 'long_output'
        when instruction_words < {min_instruction} then 'short_instruction'
        when instruction_words > {max_instruction} then 'long_instruction'
        when {filter_refusals} and refuses then 'refusal'
        else 'kept' end"""


EXPERIMENT_VERDICT = verdict(
    "coalesce(min_output_tokens, 40)",
    "coalesce(max_output_tokens, 600)",
    "coalesce(min_instruction_tokens, 2)",
    "coalesce(max_instruction_tokens, 200)",
    "coalesce(filter_refusals, true)",
)


def score_pairs_sql(pairs_subquery: str) -> str:
    """Return a subquery that adds word counts, ``refuses``, the default ``verdict`` and ``output_key`` to each pair."""
    return f"""(
        select *, {verdict()} as verdict
        from (
            select *, len({words("output")})::int as output_words,
                len({words("instruction")})::int as instruction_words,
                {refuses("output")} as refuses, lower({strip_sql("coalesce(output, '')")}) as output_key
            from {pairs_subquery}))"""


SCORED_PAIRS = score_pairs_sql("(select distinct * from raw_pairs)")

USABLE_VECTORS = """(
    select pair_id, embedding::double[] as vector
    from output_vectors
    where len(embedding) = 64 and len(list_filter(embedding, lambda x: isfinite(x))) = 64
        and len(list_filter(embedding, lambda x: x <> 0)) > 0)"""

# Recursive CTEs that turn points(scope, id, threshold, vector) into near(scope, id, duplicate_of).
# They visit each scope's linked points in ID order, accumulating the IDs dropped as near-duplicates.
NEAR_DUPLICATE_STEPS = """
    links as materialized (
        select b.scope, b.id, a.id as partner
        from points a join points b on a.scope = b.scope and a.id < b.id
        where list_cosine_similarity(a.vector, b.vector) > b.threshold),
    turns as materialized (
        select scope, id, list(partner) as partners, row_number() over (partition by scope order by id) as turn
        from links group by scope, id),
    walk as (
        select distinct scope, 0::bigint as turn, []::bigint[] as fallen from turns
        union all
        select turns.scope, turns.turn, if(list_has_all(fallen, partners), fallen, list_append(fallen, id))
        from walk join turns on turns.scope = walk.scope and turns.turn = walk.turn + 1),
    fallen as (select scope, unnest(arg_max(fallen, turn)) as partner from walk group by scope),
    near as (select scope, id, min(partner) as duplicate_of from links anti join fallen using (scope, partner)
        group by all)"""

SEEDS = f"""(
    select * from (select line_id, file_path, line_no, {strip_sql("line_text")} as seed from seed_lines)
    where seed <> '' and not starts_with(seed, '#'))"""

RESOLVED_EXPERIMENTS = """(
    select * replace (
        coalesce(seed_files, ['seeds/general_knowledge.txt']) as seed_files,
        greatest(coalesce(samples_per_seed, 3), 0) as samples_per_seed,
        coalesce(output_file, 'generated.parquet') as output_file,
        coalesce(batch_size, 8) as batch_size,
        coalesce(resume, true) as resume,
        coalesce(dedup_strategy, 'exact') as dedup_strategy,
        coalesce(semantic_threshold, 0.92) as semantic_threshold,
        coalesce(teacher_model, '') as teacher_model)
    from experiments)"""
