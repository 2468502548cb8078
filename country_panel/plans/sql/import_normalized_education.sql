-- Cohort facts from the stored tables by declared references, NaN as NULL.
SELECT p.id AS populacao_id, pa.nome AS country, p.ano AS year, p.sexo AS sex, p.faixa_etaria AS age_band, p.quantidade AS population,
       CASE WHEN isnan(m.media_anos_estudo) THEN NULL ELSE m.media_anos_estudo END AS years_total, CASE WHEN isnan(m.media_anos_primario) THEN NULL ELSE m.media_anos_primario END AS years_primary,
       CASE WHEN isnan(m.media_anos_secundario) THEN NULL ELSE m.media_anos_secundario END AS years_secondary, CASE WHEN isnan(m.media_anos_superior) THEN NULL ELSE m.media_anos_superior END AS years_tertiary,
       CASE WHEN isnan(e.porc_sem_escolaridade) THEN NULL ELSE e.porc_sem_escolaridade END AS pct_none, CASE WHEN isnan(e.porc_primario_alcancado) THEN NULL ELSE e.porc_primario_alcancado END AS pct_primary_attained,
       CASE WHEN isnan(e.porc_primario_completo) THEN NULL ELSE e.porc_primario_completo END AS pct_primary_complete, CASE WHEN isnan(e.porc_secundario_alcancado) THEN NULL ELSE e.porc_secundario_alcancado END AS pct_secondary_attained,
       CASE WHEN isnan(e.porc_secundario_completo) THEN NULL ELSE e.porc_secundario_completo END AS pct_secondary_complete, CASE WHEN isnan(e.porc_superior_alcancado) THEN NULL ELSE e.porc_superior_alcancado END AS pct_tertiary_attained,
       CASE WHEN isnan(e.porc_superior_completo) THEN NULL ELSE e.porc_superior_completo END AS pct_tertiary_complete
FROM populacao p
LEFT JOIN media_estudo m ON m.populacao_id = p.id
LEFT JOIN escolaridade e ON e.populacao_id = p.id
LEFT JOIN pais pa ON pa.id = p.pais_id
