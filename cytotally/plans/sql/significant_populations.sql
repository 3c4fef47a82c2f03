SELECT population, p_value, sort_position FROM (${compare_responders}) WHERE significant
