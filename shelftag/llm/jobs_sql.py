"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

FILL_IN_MIDDLE_DIGESTS_SQL = r"""
    WITH lined AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
               list_transform(
                   [1, 9, 17, 25], lambda place: ('0x' || substr(sha256(concat('7:', doc_id)), place, 8))::BIGINT
               ) AS draws
        FROM documents
    ),
    cut AS (
        SELECT *, len(lines) AS n,
               least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
               greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                    WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM lined
    ),
    parts AS (
        SELECT *,
               coalesce(array_to_string(lines[1:first_cut], ''), '') AS head,
               coalesce(array_to_string(lines[first_cut + 1:second_cut], ''), '') AS middle,
               coalesce(array_to_string(lines[second_cut + 1:n], ''), '') AS tail
        FROM cut
    )
    SELECT doc_id, n, form,
           if(form = 'plain', NULL, length(head)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                            WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM parts
"""
