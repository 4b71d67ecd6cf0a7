SELECT DISTINCT ON (id_bioguide) id_bioguide, term_start AS first_term, state AS first_state
FROM legislator_terms
WHERE id_bioguide IS NOT NULL AND term_start IS NOT NULL
ORDER BY id_bioguide, term_start, state NULLS LAST
