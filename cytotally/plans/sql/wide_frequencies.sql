-- One row per row of `wide` and population, with its share as a decimal and as a double.
SELECT *, ${exact_percentage} AS share, share::DOUBLE AS percentage
FROM (
    UNPIVOT (
        SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count FROM wide
    ) ON b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte INTO NAME population VALUE count
)
