-- A percentage with halves going to even, from the hundredths and what was left over on dividing by the whole.
(coalesce(hundredths + (2 * left_over + hundredths % 2 > whole)::INTEGER, 0)::INTEGER * 0.01)::DECIMAL(5, 2)
