-- 100 * count / total_count as an exact decimal with four places, halves up.
(((2000000 * count::HUGEINT + total_count) // (2 * nullif(total_count, 0)::HUGEINT))::INTEGER
    * 0.0001)
