-- Partitioning does not change this answer.
${top_products_in_month}
