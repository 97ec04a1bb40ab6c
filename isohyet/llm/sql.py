"""What the exact queries return, stated a second time as plain DuckDB SQL. The tests hold the queries to it."""

EXACT_DUPLICATES = r"""
with normalized as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents
)
select
    doc_id, min(doc_id) over equals as keep_id, count(*) over equals as group_size,
    doc_id is not distinct from keep_id as kept, sha256(text) as text_sha256
from normalized
window equals as (partition by text)
"""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
with recursive
worded as (select doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') as words from documents),
sets as (
    select doc_id, list_distinct([
        concat_ws(' ', three[1], three[2], three[3])
        for three in list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]
    ]) as shingles
    from worded
),
members as (select distinct doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select one.doc_id, other.doc_id as other_id
    from members one join members other using (shingle)
    group by one.doc_id, other.doc_id, one.size, other.size
    having 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable as (
    from links
    union
    select reachable.doc_id, links.other_id from reachable join links on links.doc_id = reachable.other_id
),
smallest as (select doc_id, min(other_id) as root from reachable group by doc_id)
select
    doc_id, len(shingles) as n_shingles, coalesce(root, doc_id) as component_id,
    doc_id is not distinct from component_id as kept
from sets left join smallest using (doc_id)
"""

_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS = f"""
with
texts as (select row_number() over () as text_id, doc_id, {_NORMALIZED_WORDS} as words from documents),
items as (select item_id, {_NORMALIZED_WORDS} as words, least(len(words), 10) as width from benchmark where width > 0),
windows as (
    select distinct item_id, width, words[start:start + width - 1] as passage
    from items, unnest(range(1, len(words) - width + 2)) starts (start)
),
places as (
    select
        text_id, start,
        list(word) over (partition by text_id order by start rows between current row and 9 following) as onward
    from (select text_id, generate_subscripts(words, 1) as start, unnest(words) as word from texts)
),
passages as (select text_id, start, width, onward[:width] as passage from places, (select distinct width from items)),
hits as (
    select text_id, count(distinct word) as n_hit, list_sort(list_distinct(list(item_id::varchar))) as item_ids
    from passages join windows using (width, passage), unnest(range(start, start + width)) covered (word)
    group by text_id
)
select
    doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, hits.n_hit is not null as contaminated
from texts left join hits using (text_id)
"""
