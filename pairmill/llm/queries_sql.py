"""Naive reference implementations of the jobs that can be expressed in DuckDB SQL. For small tables only."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
with recursive
words as (select doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') as w from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') for i in range(1, greatest(len(w) - 4, 1) + 1)]) as shingle
    from words where len(w) > 0),
sizes as (select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id),
common as (
    select x.doc_id as a, y.doc_id as b, count(*) as n from shingles x join shingles y using (shingle) group by all),
links as (
    select a, b from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, b from reached join links on a = other)
select doc_id, n as n_shingles, min(other) as component_id from reached join sizes using (doc_id) group by all
"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
with
words as (select doc_id, {_PLAIN_WORDS} as w from documents),
items as (select item_id::varchar as item, {_PLAIN_WORDS} as w from benchmark where item_id is not null),
phrases as (
    select item, least(len(w), 13) as n,
        unnest([array_to_string(w[i:i + 12], ' ') for i in range(1, greatest(len(w) - 12, 1) + 1)]) as phrase
    from items where len(w) > 0),
passages as (
    select doc_id, n, unnest(range(1, len(w) - n + 2)) as place,
        unnest([array_to_string(w[i:i + n - 1], ' ') for i in range(1, len(w) - n + 2)]) as phrase
    from words join (select distinct n from phrases) on n <= len(w)),
hits as (select doc_id, item, unnest(range(place, place + n)) as word from passages join phrases using (n, phrase)),
totals as (
    select doc_id, count(distinct word) as n_hit, count(distinct item) as n_items,
        sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256
    from documents left join hits using (doc_id) group by doc_id)
select doc_id, len(w) as n_words, n_hit, n_items, items_sha256, n_hit > 0 and 20 * n_hit >= len(w) as contaminated
from words join totals using (doc_id)
"""

_QUANTIZED = """
select vec_id, [floor(256 * c::double)::bigint for c in embedding] as x from embeddings
where len(embedding) = 64 and len([c for c in embedding if isfinite(c)]) = 64"""

EMBEDDING_DEVIATIONS = f"""
with
points as ({_QUANTIZED}),
entries as (select vec_id, x, unnest(range(64)) as place, unnest(x) as entry from points),
sums as (
    select place, count(*) as n, sum(entry) as total from (select distinct x, place, entry from entries) group by 1)
select vec_id, n, sum((n * entry - total) * (n * entry - total))::bigint as deviation
from entries join sums using (place) group by all
"""


def _lloyd_round(no: int) -> str:
    return f"""
members{no} as materialized (
    select vec_id, cluster, sum((entry - centre) * (entry - centre))::bigint as distance
    from entries join centroids{no} using (place) group by vec_id, cluster
    qualify row_number() over (partition by vec_id order by distance, cluster) = 1),
centroids{no + 1} as materialized (
    select cluster, place, coalesce(mean, centre) as centre from centroids{no} left join (
        select cluster, place, floor(sum(entry) / count(*))::bigint as mean
        from entries join members{no} using (vec_id) group by all) using (cluster, place)),"""


EMBEDDING_CLUSTERS = f"""
with
points as ({_QUANTIZED}),
entries as materialized (select vec_id, unnest(range(64)) as place, unnest(x) as entry from points),
firsts as (select vec_id, row_number() over (order by sha256('2:' || vec_id))::int - 1 as cluster from points),
centroids0 as (select cluster, place, entry as centre from firsts join entries using (vec_id) where cluster < 40),
{"".join(map(_lloyd_round, range(6)))}
digests as (
    select cluster, sha256(string_agg(centre, ',' order by place)) as centroid_sha256 from centroids5 group by 1)
select vec_id, cluster, distance, sum(distance) over (partition by cluster)::bigint as cluster_inertia,
    sum(distance) over ()::bigint as inertia, centroid_sha256
from members5 join digests using (cluster)
"""
