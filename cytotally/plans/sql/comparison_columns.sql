-- How a Mann-Whitney test, or its absence, is reported.
coalesce(n_responders, 0) AS n_responders,
coalesce(n_non_responders, 0) AS n_non_responders,
round_even(median_responder * 100, 0) / 100 AS median_responder,
round_even(median_non_responder * 100, 0) / 100 AS median_non_responder,
round_even(p * 10000, 0) / 10000 AS p_value,
coalesce(p < 0.05, false) AS significant
