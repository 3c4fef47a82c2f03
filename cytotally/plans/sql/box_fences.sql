-- Aggregates: the quartiles and fences of the shares, in exact ten-thousandths of a percent.
quantile_cont((share * 10000)::BIGINT, 0.25) AS lower_quartile,
quantile_cont((share * 10000)::BIGINT, 0.75) AS upper_quartile,
lower_quartile - 1.5 * (upper_quartile - lower_quartile) AS low,
upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS high
