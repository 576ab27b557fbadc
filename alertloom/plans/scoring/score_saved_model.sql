SELECT doc_no, model_id, [if(p < 1e-300, 0, p) FOR p IN probability] AS probability, class_no,
    class_name AS prediction
FROM {index_docs | classified}
