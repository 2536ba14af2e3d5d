-- The trigram table does not change this answer.
${customers_by_email}
