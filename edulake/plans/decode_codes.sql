-- Faculty coded answers as labels; unknown codes pass through, null stays null.
SELECT
    CO_DOCENTE_IES,
    coalesce(CASE TP_ORGANIZACAO_ACADEMICA WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Universidade' WHEN '2' THEN 'Centro Universitário' WHEN '3' THEN 'Faculdade' WHEN '4' THEN 'Instituto Federal de Educação, Ciência e Tecnologia' WHEN '5' THEN 'Centro Federal de Educação Tecnológica' END, TP_ORGANIZACAO_ACADEMICA) AS Organizacao_Academica,
    coalesce(CASE TP_SITUACAO WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Em exercício' WHEN '2' THEN 'Afastado para qualificação' WHEN '3' THEN 'Afastado para exercício em outros órgãos/entidades' WHEN '4' THEN 'Afastado por outros motivos' WHEN '5' THEN 'Afastado para tratamento de saúde' WHEN '6' THEN 'Falecido' END, TP_SITUACAO) AS Situacao,
    coalesce(CASE TP_ESCOLARIDADE WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Sem Graduação' WHEN '2' THEN 'Graduação' WHEN '3' THEN 'Especialização' WHEN '4' THEN 'Mestrado' WHEN '5' THEN 'Doutorado' END, TP_ESCOLARIDADE) AS Escolaridade,
    coalesce(CASE TP_REGIME_TRABALHO WHEN 'x' THEN 'Não consta' WHEN '0' THEN 'Não informado' WHEN '1' THEN 'Tempo Integral com dedicação exclusiva' WHEN '2' THEN 'Tempo Integral sem dedicação exclusiva' WHEN '3' THEN 'Tempo Parcial' WHEN '4' THEN 'Horista' END, TP_REGIME_TRABALHO) AS Regime_Trabalho,
    coalesce(CASE TP_COR_RACA WHEN 'x' THEN 'Não consta' WHEN '0' THEN 'Não quis declarar' WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda' WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena' WHEN '9' THEN 'Não resposta' END, TP_COR_RACA) AS Cor_Raca,
    coalesce(CASE TP_SEXO WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Feminino' WHEN '2' THEN 'Masculino' END, TP_SEXO) AS Sexo,
    coalesce(CASE TP_NACIONALIDADE WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Brasileira' WHEN '2' THEN 'Brasileira - nascido no exterior ou naturalizado' WHEN '3' THEN 'Estrangeira' END, TP_NACIONALIDADE) AS Nacionalidade
FROM faculty_records
