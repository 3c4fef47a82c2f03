-- The upper tail at `chi_square` with `freedom` degrees of freedom, by the incomplete gamma series.
CASE WHEN chi_square = 0 THEN 1
    WHEN chi_square > 150 + 3 * freedom THEN 0
    WHEN chi_square > 0 THEN greatest(0, 1 - list_sum(list_transform(range(400), lambda k: exp(
        (k + freedom / 2) * ln(chi_square / 2) - chi_square / 2 - lgamma(k + freedom / 2 + 1)))))
END
