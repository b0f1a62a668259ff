"""DuckDB SQL reference implementations of four queries, used by the tests to verify results."""

DEDUPLICATED_LINES_SQL = r"""
    with lines as (
        select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as number
        from (select doc_id, string_split(text, chr(10)) as parts from documents where text != '')
    ),
    filled as (
        select doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) as content
        from lines where content != ''
    ),
    windows as (
        select doc_id, number as first_line, lead(number, 2) over page as last_line,
               [content, lead(content) over page, lead(content, 2) over page] as contents
        from filled window page as (partition by doc_id order by number)
    ),
    later as (
        select * from windows where last_line is not null
        qualify row_number() over (partition by contents order by doc_id, first_line) > 1
    ),
    marked as (
        select *, exists (
            select 1 from later w
            where w.doc_id = l.doc_id and l.number between w.first_line and w.last_line
        ) as removed
        from lines l
    )
    select doc_id, count(line) as n_lines, count(line) filter (removed) as n_lines_removed,
           if(count(line) = 0, d.text,
              coalesce(string_agg(line, chr(10) order by number) filter (not removed), '')) as text
    from documents d left join marked using (doc_id)
    group by doc_id, d.text
"""

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
    with docs as (select doc_id, {_WORDS_SQL} as words from documents),
    items as (
        select item_id, {_WORDS_SQL} as words, least(len(words), 10) as size
        from benchmark where size > 0
    ),
    wanted as (
        select item_id, unnest(
            [array_to_string(words[i : i + size - 1], ' ') for i in range(1, len(words) - size + 2)]
        ) as passage
        from items
    ),
    offered as (
        select doc_id, size, unnest(range(1, len(words) - size + 2)) as start, unnest(
            [array_to_string(words[i : i + size - 1], ' ') for i in range(1, len(words) - size + 2)]
        ) as passage
        from docs, (select distinct size from items)
    ),
    hits as (
        select doc_id, item_id::varchar as item, unnest(range(start, start + size)) as place
        from offered join wanted using (passage)
    )
    select doc_id, any_value(len(words)) as n_words, count(distinct place) as n_hit,
           count(distinct item) as n_items,
           sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256,
           n_hit > 0 as contaminated
    from docs left join hits using (doc_id)
    group by doc_id
"""

NEAREST_VECTORS_SQL = """
    with vectors as (
        select vec_id, [floor(256 * x::double) for x in embedding] as levels
        from embeddings where len([x for x in embedding if isfinite(x)]) = len(embedding)
    ),
    scores as (
        select q.vec_id as query_id, c.vec_id, list_dot_product(q.levels, c.levels)::bigint as score
        from vectors q join vectors c on c.vec_id != q.vec_id
        where q.vec_id % 50 = 0
    )
    select query_id,
           (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
           vec_id, score
    from scores qualify rank <= 5
"""

NEAR_DUPLICATE_CLASSES_SQL = rf"""
    with recursive docs as (
        select doc_id, regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+') as words
        from documents
    ),
    shingles as (
        select distinct doc_id, unnest(
            [array_to_string(words[i : i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))]
        ) as shingle
        from docs where len(words) > 0
    ),
    sizes as (
        select doc_id, count(shingle) as size from docs left join shingles using (doc_id) group by 1
    ),
    links as (
        select one, other
        from (
            select a.doc_id as one, b.doc_id as other, count(*) as common
            from shingles a join shingles b using (shingle) group by all
        )
        join sizes a on a.doc_id = one join sizes b on b.doc_id = other
        where 100 * common >= 85 * (a.size + b.size - common)
    ),
    reach(doc_id, reached) as (
        select doc_id, doc_id from docs
        union
        select doc_id, other from reach join links on one = reached
    )
    select doc_id, size as n_shingles, min(reached) as component_id, count(*) as component_size
    from reach join sizes using (doc_id) group by all
"""
