-- One dequantised vector per cell and year: band means over the distinct rows, nodata skipped.
WITH d AS (SELECT DISTINCT * FROM cell_embeddings),
g AS (
  SELECT bng_ref, year, count(*) AS variants,
       avg(CASE WHEN A00 = -128 THEN NULL ELSE (A00 / 127.5) * (abs(CAST(A00 AS DOUBLE)) / 127.5) END) AS m0,
       avg(CASE WHEN A01 = -128 THEN NULL ELSE (A01 / 127.5) * (abs(CAST(A01 AS DOUBLE)) / 127.5) END) AS m1,
       avg(CASE WHEN A02 = -128 THEN NULL ELSE (A02 / 127.5) * (abs(CAST(A02 AS DOUBLE)) / 127.5) END) AS m2,
       avg(CASE WHEN A03 = -128 THEN NULL ELSE (A03 / 127.5) * (abs(CAST(A03 AS DOUBLE)) / 127.5) END) AS m3,
       avg(CASE WHEN A04 = -128 THEN NULL ELSE (A04 / 127.5) * (abs(CAST(A04 AS DOUBLE)) / 127.5) END) AS m4,
       avg(CASE WHEN A05 = -128 THEN NULL ELSE (A05 / 127.5) * (abs(CAST(A05 AS DOUBLE)) / 127.5) END) AS m5,
       avg(CASE WHEN A06 = -128 THEN NULL ELSE (A06 / 127.5) * (abs(CAST(A06 AS DOUBLE)) / 127.5) END) AS m6,
       avg(CASE WHEN A07 = -128 THEN NULL ELSE (A07 / 127.5) * (abs(CAST(A07 AS DOUBLE)) / 127.5) END) AS m7,
       avg(CASE WHEN A08 = -128 THEN NULL ELSE (A08 / 127.5) * (abs(CAST(A08 AS DOUBLE)) / 127.5) END) AS m8,
       avg(CASE WHEN A09 = -128 THEN NULL ELSE (A09 / 127.5) * (abs(CAST(A09 AS DOUBLE)) / 127.5) END) AS m9,
       avg(CASE WHEN A10 = -128 THEN NULL ELSE (A10 / 127.5) * (abs(CAST(A10 AS DOUBLE)) / 127.5) END) AS m10,
       avg(CASE WHEN A11 = -128 THEN NULL ELSE (A11 / 127.5) * (abs(CAST(A11 AS DOUBLE)) / 127.5) END) AS m11,
       avg(CASE WHEN A12 = -128 THEN NULL ELSE (A12 / 127.5) * (abs(CAST(A12 AS DOUBLE)) / 127.5) END) AS m12,
       avg(CASE WHEN A13 = -128 THEN NULL ELSE (A13 / 127.5) * (abs(CAST(A13 AS DOUBLE)) / 127.5) END) AS m13,
       avg(CASE WHEN A14 = -128 THEN NULL ELSE (A14 / 127.5) * (abs(CAST(A14 AS DOUBLE)) / 127.5) END) AS m14,
       avg(CASE WHEN A15 = -128 THEN NULL ELSE (A15 / 127.5) * (abs(CAST(A15 AS DOUBLE)) / 127.5) END) AS m15,
       avg(CASE WHEN A16 = -128 THEN NULL ELSE (A16 / 127.5) * (abs(CAST(A16 AS DOUBLE)) / 127.5) END) AS m16,
       avg(CASE WHEN A17 = -128 THEN NULL ELSE (A17 / 127.5) * (abs(CAST(A17 AS DOUBLE)) / 127.5) END) AS m17,
       avg(CASE WHEN A18 = -128 THEN NULL ELSE (A18 / 127.5) * (abs(CAST(A18 AS DOUBLE)) / 127.5) END) AS m18,
       avg(CASE WHEN A19 = -128 THEN NULL ELSE (A19 / 127.5) * (abs(CAST(A19 AS DOUBLE)) / 127.5) END) AS m19,
       avg(CASE WHEN A20 = -128 THEN NULL ELSE (A20 / 127.5) * (abs(CAST(A20 AS DOUBLE)) / 127.5) END) AS m20,
       avg(CASE WHEN A21 = -128 THEN NULL ELSE (A21 / 127.5) * (abs(CAST(A21 AS DOUBLE)) / 127.5) END) AS m21,
       avg(CASE WHEN A22 = -128 THEN NULL ELSE (A22 / 127.5) * (abs(CAST(A22 AS DOUBLE)) / 127.5) END) AS m22,
       avg(CASE WHEN A23 = -128 THEN NULL ELSE (A23 / 127.5) * (abs(CAST(A23 AS DOUBLE)) / 127.5) END) AS m23,
       avg(CASE WHEN A24 = -128 THEN NULL ELSE (A24 / 127.5) * (abs(CAST(A24 AS DOUBLE)) / 127.5) END) AS m24,
       avg(CASE WHEN A25 = -128 THEN NULL ELSE (A25 / 127.5) * (abs(CAST(A25 AS DOUBLE)) / 127.5) END) AS m25,
       avg(CASE WHEN A26 = -128 THEN NULL ELSE (A26 / 127.5) * (abs(CAST(A26 AS DOUBLE)) / 127.5) END) AS m26,
       avg(CASE WHEN A27 = -128 THEN NULL ELSE (A27 / 127.5) * (abs(CAST(A27 AS DOUBLE)) / 127.5) END) AS m27,
       avg(CASE WHEN A28 = -128 THEN NULL ELSE (A28 / 127.5) * (abs(CAST(A28 AS DOUBLE)) / 127.5) END) AS m28,
       avg(CASE WHEN A29 = -128 THEN NULL ELSE (A29 / 127.5) * (abs(CAST(A29 AS DOUBLE)) / 127.5) END) AS m29,
       avg(CASE WHEN A30 = -128 THEN NULL ELSE (A30 / 127.5) * (abs(CAST(A30 AS DOUBLE)) / 127.5) END) AS m30,
       avg(CASE WHEN A31 = -128 THEN NULL ELSE (A31 / 127.5) * (abs(CAST(A31 AS DOUBLE)) / 127.5) END) AS m31,
       avg(CASE WHEN A32 = -128 THEN NULL ELSE (A32 / 127.5) * (abs(CAST(A32 AS DOUBLE)) / 127.5) END) AS m32,
       avg(CASE WHEN A33 = -128 THEN NULL ELSE (A33 / 127.5) * (abs(CAST(A33 AS DOUBLE)) / 127.5) END) AS m33,
       avg(CASE WHEN A34 = -128 THEN NULL ELSE (A34 / 127.5) * (abs(CAST(A34 AS DOUBLE)) / 127.5) END) AS m34,
       avg(CASE WHEN A35 = -128 THEN NULL ELSE (A35 / 127.5) * (abs(CAST(A35 AS DOUBLE)) / 127.5) END) AS m35,
       avg(CASE WHEN A36 = -128 THEN NULL ELSE (A36 / 127.5) * (abs(CAST(A36 AS DOUBLE)) / 127.5) END) AS m36,
       avg(CASE WHEN A37 = -128 THEN NULL ELSE (A37 / 127.5) * (abs(CAST(A37 AS DOUBLE)) / 127.5) END) AS m37,
       avg(CASE WHEN A38 = -128 THEN NULL ELSE (A38 / 127.5) * (abs(CAST(A38 AS DOUBLE)) / 127.5) END) AS m38,
       avg(CASE WHEN A39 = -128 THEN NULL ELSE (A39 / 127.5) * (abs(CAST(A39 AS DOUBLE)) / 127.5) END) AS m39,
       avg(CASE WHEN A40 = -128 THEN NULL ELSE (A40 / 127.5) * (abs(CAST(A40 AS DOUBLE)) / 127.5) END) AS m40,
       avg(CASE WHEN A41 = -128 THEN NULL ELSE (A41 / 127.5) * (abs(CAST(A41 AS DOUBLE)) / 127.5) END) AS m41,
       avg(CASE WHEN A42 = -128 THEN NULL ELSE (A42 / 127.5) * (abs(CAST(A42 AS DOUBLE)) / 127.5) END) AS m42,
       avg(CASE WHEN A43 = -128 THEN NULL ELSE (A43 / 127.5) * (abs(CAST(A43 AS DOUBLE)) / 127.5) END) AS m43,
       avg(CASE WHEN A44 = -128 THEN NULL ELSE (A44 / 127.5) * (abs(CAST(A44 AS DOUBLE)) / 127.5) END) AS m44,
       avg(CASE WHEN A45 = -128 THEN NULL ELSE (A45 / 127.5) * (abs(CAST(A45 AS DOUBLE)) / 127.5) END) AS m45,
       avg(CASE WHEN A46 = -128 THEN NULL ELSE (A46 / 127.5) * (abs(CAST(A46 AS DOUBLE)) / 127.5) END) AS m46,
       avg(CASE WHEN A47 = -128 THEN NULL ELSE (A47 / 127.5) * (abs(CAST(A47 AS DOUBLE)) / 127.5) END) AS m47,
       avg(CASE WHEN A48 = -128 THEN NULL ELSE (A48 / 127.5) * (abs(CAST(A48 AS DOUBLE)) / 127.5) END) AS m48,
       avg(CASE WHEN A49 = -128 THEN NULL ELSE (A49 / 127.5) * (abs(CAST(A49 AS DOUBLE)) / 127.5) END) AS m49,
       avg(CASE WHEN A50 = -128 THEN NULL ELSE (A50 / 127.5) * (abs(CAST(A50 AS DOUBLE)) / 127.5) END) AS m50,
       avg(CASE WHEN A51 = -128 THEN NULL ELSE (A51 / 127.5) * (abs(CAST(A51 AS DOUBLE)) / 127.5) END) AS m51,
       avg(CASE WHEN A52 = -128 THEN NULL ELSE (A52 / 127.5) * (abs(CAST(A52 AS DOUBLE)) / 127.5) END) AS m52,
       avg(CASE WHEN A53 = -128 THEN NULL ELSE (A53 / 127.5) * (abs(CAST(A53 AS DOUBLE)) / 127.5) END) AS m53,
       avg(CASE WHEN A54 = -128 THEN NULL ELSE (A54 / 127.5) * (abs(CAST(A54 AS DOUBLE)) / 127.5) END) AS m54,
       avg(CASE WHEN A55 = -128 THEN NULL ELSE (A55 / 127.5) * (abs(CAST(A55 AS DOUBLE)) / 127.5) END) AS m55,
       avg(CASE WHEN A56 = -128 THEN NULL ELSE (A56 / 127.5) * (abs(CAST(A56 AS DOUBLE)) / 127.5) END) AS m56,
       avg(CASE WHEN A57 = -128 THEN NULL ELSE (A57 / 127.5) * (abs(CAST(A57 AS DOUBLE)) / 127.5) END) AS m57,
       avg(CASE WHEN A58 = -128 THEN NULL ELSE (A58 / 127.5) * (abs(CAST(A58 AS DOUBLE)) / 127.5) END) AS m58,
       avg(CASE WHEN A59 = -128 THEN NULL ELSE (A59 / 127.5) * (abs(CAST(A59 AS DOUBLE)) / 127.5) END) AS m59,
       avg(CASE WHEN A60 = -128 THEN NULL ELSE (A60 / 127.5) * (abs(CAST(A60 AS DOUBLE)) / 127.5) END) AS m60,
       avg(CASE WHEN A61 = -128 THEN NULL ELSE (A61 / 127.5) * (abs(CAST(A61 AS DOUBLE)) / 127.5) END) AS m61,
       avg(CASE WHEN A62 = -128 THEN NULL ELSE (A62 / 127.5) * (abs(CAST(A62 AS DOUBLE)) / 127.5) END) AS m62,
       avg(CASE WHEN A63 = -128 THEN NULL ELSE (A63 / 127.5) * (abs(CAST(A63 AS DOUBLE)) / 127.5) END) AS m63
  FROM d GROUP BY bng_ref, year
), v AS (
  SELECT bng_ref, year, variants, list_value(m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16, m17, m18, m19, m20, m21, m22, m23, m24, m25, m26, m27, m28, m29, m30, m31, m32, m33, m34, m35, m36, m37, m38, m39, m40, m41, m42, m43, m44, m45, m46, m47, m48, m49, m50, m51, m52, m53, m54, m55, m56, m57, m58, m59, m60, m61, m62, m63) AS vector FROM g
)
SELECT bng_ref, year, vector, CAST(variants AS INTEGER) AS variants,
       CAST(len(list_filter(vector, lambda x: x IS NOT NULL)) AS INTEGER) AS valid_bands,
       sqrt(list_sum(list_transform(list_filter(vector, lambda x: x IS NOT NULL), lambda x: x * x))) AS norm
FROM v
