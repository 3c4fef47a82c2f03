-- An aggregate: the exact mean of the non-null shares to four decimals, halves up.
((((20000 * sum(share))::HUGEINT + count(share)) // (2 * count(share)))::INTEGER * 0.0001)
