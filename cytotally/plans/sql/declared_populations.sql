-- The populations of a sheet in their declared order.
SELECT * FROM (
    VALUES ('b_cell', 1), ('cd8_t_cell', 2), ('cd4_t_cell', 3), ('nk_cell', 4), ('monocyte', 5)
) AS declared(population, declared_no)
