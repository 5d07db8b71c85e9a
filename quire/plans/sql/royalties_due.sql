SELECT author_id, print_lines, ebook_lines, print_revenue, ebook_revenue, total_revenue, royalty_due, eligible FROM royalties_2024
