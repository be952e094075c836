SELECT * FROM scatter_points
