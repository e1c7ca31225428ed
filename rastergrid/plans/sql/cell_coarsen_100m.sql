-- Mean vector of the 10 m cells of each 100 m square and year.
SELECT substr(bng_ref, 1, 5) || substr(bng_ref, 7, 3) AS ref100, year, CAST(count(*) AS INTEGER) AS cells,
       list_value(avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4]), avg(vector[5]), avg(vector[6]), avg(vector[7]), avg(vector[8]), avg(vector[9]), avg(vector[10]), avg(vector[11]), avg(vector[12]), avg(vector[13]), avg(vector[14]), avg(vector[15]), avg(vector[16]), avg(vector[17]), avg(vector[18]), avg(vector[19]), avg(vector[20]), avg(vector[21]), avg(vector[22]), avg(vector[23]), avg(vector[24]), avg(vector[25]), avg(vector[26]), avg(vector[27]), avg(vector[28]), avg(vector[29]), avg(vector[30]), avg(vector[31]), avg(vector[32]), avg(vector[33]), avg(vector[34]), avg(vector[35]), avg(vector[36]), avg(vector[37]), avg(vector[38]), avg(vector[39]), avg(vector[40]), avg(vector[41]), avg(vector[42]), avg(vector[43]), avg(vector[44]), avg(vector[45]), avg(vector[46]), avg(vector[47]), avg(vector[48]), avg(vector[49]), avg(vector[50]), avg(vector[51]), avg(vector[52]), avg(vector[53]), avg(vector[54]), avg(vector[55]), avg(vector[56]), avg(vector[57]), avg(vector[58]), avg(vector[59]), avg(vector[60]), avg(vector[61]), avg(vector[62]), avg(vector[63]), avg(vector[64])) AS mean
FROM (__cell_vectors__) GROUP BY 1, 2
