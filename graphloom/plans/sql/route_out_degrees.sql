SELECT src AS id, count(*) AS out_degree FROM routes GROUP BY src
