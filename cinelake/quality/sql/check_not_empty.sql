SELECT *, n_rows > 0 AS passed FROM result_sizes
