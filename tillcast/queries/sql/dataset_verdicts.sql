WITH firsts AS (
    SELECT *, list_position([n > 0 FOR n IN faults], true) AS first_fault FROM dataset_faults
)
SELECT shop_id, split, raw_rows,
       coalesce(['bad_promo', 'bad_date', 'date_conflict', 'budget_text', 'negative_budget',
                 'count_text', 'uncovered_date'][first_fault], 'ok') AS verdict,
       coalesce(faults[first_fault], 0) AS faulty_rows
FROM firsts
