SELECT [
    'airflow', 'aws', 'azure', 'databricks', 'dbt', 'deep learning', 'docker', 'gcp', 'genai',
    'git', 'kafka', 'kubernetes', 'llm', 'looker', 'machine learning', 'mysql', 'nlp', 'numpy',
    'pandas', 'postgresql', 'power bi', 'python', 'pytorch', 'scikit-learn', 'snowflake', 'spark',
    'sql', 'tableau', 'tensorflow', 'terraform'
] AS terms
