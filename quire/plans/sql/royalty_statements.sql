SELECT r.author_id,
       CAST(r.author_id AS VARCHAR) || coalesce(regexp_replace(a.last_name, '[/\\:*?"<>|\x00-\x1f\x7f-\x9f]', '_', 'g'), '') AS statement_key,
       a.full_name, r.print_lines, r.ebook_lines, r.total_revenue, r.royalty_due
FROM royalties_2024 r JOIN authors a USING (author_id) WHERE r.eligible
